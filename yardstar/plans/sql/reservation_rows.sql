-- The reservations that a load accepts, given the dimensions and the relation `run`.
SELECT reserva_id AS reserva_id_oltp, criado_em::DATE AS data_criacao,
       retirada_prevista::DATE AS data_retirada_prevista, devolucao_prevista::DATE AS data_devolucao_prevista,
       cliente_id, veiculo_grupo_id, nome_grupo AS grupo_veiculo, patio_retirada_id,
       situacao_reserva AS situacao_reserva_oltp, 1 AS quantidade_reservas,
       (round(date_diff('microsecond', retirada_prevista, devolucao_prevista) / 864e6) / 100)::DECIMAL(10, 2)
           AS duracao_em_dias_prevista,
       (round(date_diff('microsecond', (FROM run), retirada_prevista) / 864e6) / 100)::DECIMAL(10, 2)
           AS dias_ate_retirada_prevista
FROM ({current_reservations})
JOIN ({current_groups}) USING (grupo_id, empresa_id)
JOIN (
    SELECT nome_grupo_veiculo AS nome_grupo, min(veiculo_id_oltp) AS veiculo_grupo_id FROM vehicles GROUP BY 1
) USING (nome_grupo)
WHERE year(criado_em) BETWEEN 2020 AND 2025 AND year(retirada_prevista) BETWEEN 2020 AND 2025
  AND year(devolucao_prevista) BETWEEN 2020 AND 2025 AND situacao_reserva IS NOT NULL
  AND cliente_id IN (SELECT cliente_id_oltp FROM customers) AND patio_retirada_id IN (SELECT patio_id_oltp FROM yards)
