-- The newest row of each yard.
SELECT * FROM patios
QUALIFY row_number() OVER (PARTITION BY patio_id ORDER BY extraido_em DESC, empresa_id DESC) = 1
