-- The newest row of each charge.
SELECT * FROM cobrancas
QUALIFY row_number() OVER (PARTITION BY cobranca_id ORDER BY extraido_em DESC, empresa_id DESC) = 1
