-- The peak is reached at some pickup, so count the reservations held at each one.
WITH held AS (
    FROM ({current_reservations})
    WHERE situacao_reserva IS DISTINCT FROM 'Cancelada' AND devolucao_prevista > retirada_prevista
), at_pickups AS (
    SELECT patio_retirada_id, empresa_id, grupo_id, a.reserva_id, a.retirada_prevista AS t, count(*) AS n
    FROM held a JOIN held b USING (patio_retirada_id, empresa_id, grupo_id)
    WHERE b.retirada_prevista <= a.retirada_prevista AND a.retirada_prevista < b.devolucao_prevista
    GROUP BY ALL
)
SELECT patio_retirada_id, empresa_id, grupo_id, count(*) AS reservas, max(n) AS pico,
       first(t ORDER BY n DESC, t) AS inicio_pico
FROM at_pickups
GROUP BY ALL
