WITH {first_dimensions}, rentals AS (FROM locacoes)
SELECT * EXCLUDE (extraido_em, empresa_id) FROM ({reported_moves})
QUALIFY row_number() OVER (PARTITION BY locacao_id_oltp ORDER BY extraido_em, empresa_id) = 1
