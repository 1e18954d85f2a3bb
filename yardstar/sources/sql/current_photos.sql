-- The newest row of each photo.
SELECT * FROM fotos_veiculos
QUALIFY row_number() OVER (PARTITION BY foto_id ORDER BY extraido_em DESC, empresa_id DESC) = 1
