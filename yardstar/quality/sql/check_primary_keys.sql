SELECT tabela, id, count(*) AS linhas, count(DISTINCT empresa_id) AS empresas,
       count(*) - count(DISTINCT (empresa_id, extraido_em)) AS repetidas
FROM ({extracted_ids})
GROUP BY tabela, id
HAVING empresas > 1 OR repetidas > 0
