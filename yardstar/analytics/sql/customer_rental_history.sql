SELECT locacao_id, cliente_id, row_number() OVER life AS ordem, lag(retirada_real) OVER life AS retirada_anterior,
       count(*) OVER (PARTITION BY cliente_id ORDER BY retirada_real
                      RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
           AS locacoes_90_dias,
       (sum(coalesce(valor_final, 0)) OVER life)::DECIMAL(20, 2) AS gasto_acumulado
FROM ({current_rentals})
WHERE cliente_id IS NOT NULL AND retirada_real IS NOT NULL
WINDOW life AS (PARTITION BY cliente_id ORDER BY retirada_real, locacao_id)
