WITH RECURSIVE steps AS (SELECT DISTINCT patio_origem_id AS i, patio_destino_id AS j FROM ({fact_yard_movement})),
reach AS (
    SELECT unnest([i, j]) AS i, unnest([steps.i, j]) AS j FROM steps
    UNION
    SELECT reach.i, steps.j FROM reach JOIN steps ON steps.i = reach.j
)
SELECT there.i AS patio_id, min(back.i) AS classe, count(back.i) AS tamanho, count(back.i) = count(*) AS fechada
FROM reach there LEFT JOIN reach back ON (back.i, back.j) = (there.j, there.i)
GROUP BY there.i
