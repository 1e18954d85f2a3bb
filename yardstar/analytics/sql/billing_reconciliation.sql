WITH charges AS (
    SELECT locacao_id, count(*) AS n, sum(valor) AS total FROM ({current_charges})
    WHERE locacao_id IS NOT NULL GROUP BY ALL
)
SELECT locacao_id,
       CASE WHEN extraido_em IS NULL THEN 'sem_locacao'
            WHEN devolucao_real IS NOT NULL AND valor_final IS NULL THEN 'sem_valor_final'
            WHEN valor_final IS NOT NULL AND n IS NULL THEN 'sem_cobranca'
            WHEN coalesce(total, 0) != valor_final THEN 'divergente' END AS motivo,
       coalesce(n, 0) AS cobrancas, coalesce(total, 0)::DECIMAL(20, 2) AS valor_cobrado, valor_final,
       (coalesce(total, 0) - valor_final)::DECIMAL(20, 2) AS diferenca
FROM ({current_rentals}) FULL JOIN charges USING (locacao_id)
WHERE motivo IS NOT NULL
