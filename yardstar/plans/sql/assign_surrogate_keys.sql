SELECT empresa_id, locacao_id, if(min(extraido_em) < TIMESTAMP '2025-07-01', 1, 2) AS carga
FROM locacoes
GROUP BY ALL
