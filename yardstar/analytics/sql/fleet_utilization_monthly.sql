-- Sweeps each vehicle's month from one pickup or return to the next, adding the stretches with a rental on.
WITH months AS (
    SELECT mes, mes + INTERVAL 1 MONTH AS next_month
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2025-09-01', INTERVAL 1 MONTH) months(mes)
), pieces AS (
    SELECT veiculo_id, mes, greatest(retirada_real, mes) AS a, least(devolucao_real, next_month) AS b
    FROM ({current_rentals}) JOIN months ON retirada_real < next_month
    WHERE veiculo_id IS NOT NULL AND b > a
), sweep AS (
    SELECT *, sum(step) OVER by_time AS depth, date_diff('microsecond', t, lead(t) OVER by_time) AS stretch
    FROM (SELECT veiculo_id, mes, unnest([a, b]) AS t, unnest([1, -1]) AS step FROM pieces)
    WINDOW by_time AS (PARTITION BY veiculo_id, mes ORDER BY t)
)
SELECT veiculo_id, mes::DATE AS mes, count(*) // 2 AS locacoes,
       sum(stretch) FILTER (depth > 0) / 1e6 / (day(last_day(sweep.mes)) * 86400) AS utilizacao
FROM sweep
GROUP BY veiculo_id, sweep.mes
