WITH rentals AS (
    FROM ({current_rentals}) WHERE retirada_real IS NOT NULL AND (devolucao_real <= retirada_real) IS NOT TRUE
), outs AS (
    SELECT date_trunc('hour', retirada_real) AS h, count(*) AS n, sum(count(*)) OVER (ORDER BY h) AS so_far
    FROM rentals GROUP BY h
), backs AS (
    SELECT date_trunc('hour', devolucao_real) AS h, count(*) AS n, sum(count(*)) OVER (ORDER BY h) AS so_far
    FROM rentals WHERE devolucao_real IS NOT NULL GROUP BY h
)
SELECT inicio, strftime(inicio, '%H:%M:%S') AS hora_completa, if(outs.h = inicio, outs.n, 0) AS retiradas,
       if(backs.h = inicio, backs.n, 0) AS devolucoes,
       (coalesce(outs.so_far, 0) - coalesce(backs.so_far, 0))::BIGINT AS em_curso
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 HOUR) hours(inicio)
ASOF LEFT JOIN outs ON outs.h <= inicio
ASOF LEFT JOIN backs ON backs.h <= inicio
