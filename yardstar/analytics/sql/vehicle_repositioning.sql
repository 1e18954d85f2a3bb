WITH neighbours AS (
    SELECT *, lead(retirada_real) OVER life AS next_pickup, lead(patio_retirada_id) OVER life AS next_yard
    FROM ({current_rentals})
    WHERE veiculo_id IS NOT NULL AND retirada_real IS NOT NULL
    WINDOW life AS (PARTITION BY veiculo_id ORDER BY retirada_real, locacao_id)
)
SELECT patio_devolucao_id AS patio_origem_id, next_yard AS patio_destino_id, count(*) AS transferencias,
       count(DISTINCT veiculo_id) AS veiculos,
       sum(date_diff('microsecond', devolucao_real, next_pickup)) / 1e6 / 3600 / count(*) AS horas_medias
FROM neighbours
WHERE devolucao_real <= next_pickup AND patio_devolucao_id != next_yard
GROUP BY ALL
