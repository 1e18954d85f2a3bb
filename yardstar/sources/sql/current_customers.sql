-- The newest row of each customer id.
SELECT * FROM clientes
QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY extraido_em DESC, empresa_id DESC) = 1
