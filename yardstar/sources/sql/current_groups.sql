-- The newest row of each company's vehicle groups.
SELECT * FROM grupos_veiculos
QUALIFY row_number() OVER (PARTITION BY grupo_id, empresa_id ORDER BY extraido_em DESC, empresa_id DESC) = 1
