-- The newest row of each parking space.
SELECT * FROM vagas
QUALIFY row_number() OVER (PARTITION BY vaga_id ORDER BY extraido_em DESC, empresa_id DESC) = 1
