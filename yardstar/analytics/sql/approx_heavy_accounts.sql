SELECT cliente_id, patio_retirada_id, count(*) AS locacoes
FROM ({current_rentals})
WHERE cliente_id IS NOT NULL AND patio_retirada_id IS NOT NULL
GROUP BY cliente_id, patio_retirada_id
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
