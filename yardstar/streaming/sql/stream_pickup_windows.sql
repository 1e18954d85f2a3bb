SELECT patio_retirada_id, inicio, inicio + INTERVAL 24 HOURS AS fim, count(*) AS retiradas
FROM (
    SELECT patio_retirada_id, time_bucket(INTERVAL 6 HOURS, retirada_real) - to_hours(unnest([0, 6, 12, 18])) AS inicio
    FROM (SELECT DISTINCT locacao_id, patio_retirada_id, retirada_real FROM locacoes)
    WHERE patio_retirada_id IS NOT NULL AND retirada_real IS NOT NULL
)
GROUP BY ALL
