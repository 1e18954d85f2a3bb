WITH photos AS ({current_photos}), checked AS (
    SELECT patio_retirada_id, devolucao_real,
           EXISTS (FROM photos p WHERE p.veiculo_id = r.veiculo_id AND finalidade = 'Entrega'
                   AND abs(date_diff('microsecond', enviado_em, retirada_real)) <= 21600000000) AS handover,
           EXISTS (FROM photos p WHERE p.veiculo_id = r.veiculo_id AND finalidade = 'Devolução'
                   AND abs(date_diff('microsecond', enviado_em, devolucao_real)) <= 21600000000) AS returned
    FROM ({current_rentals}) r
    WHERE patio_retirada_id IS NOT NULL
)
SELECT patio_retirada_id, count(*) AS locacoes, count(devolucao_real) AS devolvidas,
       count(*) FILTER (handover) AS com_entrega, count(*) FILTER (returned) AS com_devolucao,
       count(*) FILTER (handover AND returned) AS com_ambas
FROM checked
GROUP BY ALL
