-- The newest row of each rental.
SELECT * FROM locacoes
QUALIFY row_number() OVER (PARTITION BY locacao_id ORDER BY extraido_em DESC, empresa_id DESC) = 1
