WITH ends AS (
    SELECT unnest([patio_origem_id, patio_destino_id]) AS patio_id, data_devolucao AS dia, unnest([-1, 1]) AS gain
    FROM ({fact_yard_movement})
)
SELECT patio_id, dia, count(*) FILTER (gain < 0) AS saidas, count(*) FILTER (gain > 0) AS entradas,
       (sum(sum(gain)) OVER (PARTITION BY patio_id ORDER BY dia))::BIGINT AS saldo_acumulado,
       (sum(sum(gain)) OVER (PARTITION BY patio_id ORDER BY dia RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT
           AS saldo_7_dias
FROM ends
GROUP BY patio_id, dia
