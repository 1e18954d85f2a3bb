-- The yards and days that the forecast covers, and their true pickups.
WITH pickups AS (
    SELECT patio_retirada_id, retirada_real::DATE AS dia, count(*) AS n
    FROM ({current_rentals}) WHERE patio_retirada_id IS NOT NULL GROUP BY ALL
), covered AS (
    SELECT patio_retirada_id, DATE '2025-09-01' + unnest(range(28))::INT AS dia
    FROM (SELECT DISTINCT patio_retirada_id FROM pickups WHERE dia < DATE '2025-09-01')
)
SELECT patio_retirada_id, dia, coalesce(n, 0) AS realizado FROM covered LEFT JOIN pickups USING (patio_retirada_id, dia)
