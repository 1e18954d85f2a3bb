-- The newest row of each driver.
SELECT * FROM motoristas
QUALIFY row_number() OVER (PARTITION BY motorista_id ORDER BY extraido_em DESC, empresa_id DESC) = 1
