-- The recency, frequency and spend by which customers are segmented.
SELECT cliente_id, DATE '2025-10-01' - max(retirada_real)::DATE AS recencia_dias, count(*) AS locacoes,
       greatest(coalesce(sum(valor_final), 0), 0) AS gasto
FROM ({current_rentals})
WHERE cliente_id IS NOT NULL AND retirada_real < TIMESTAMP '2025-10-01'
GROUP BY cliente_id
