-- The newest row of each service record.
SELECT * FROM prontuarios_veiculos
QUALIFY row_number() OVER (PARTITION BY prontuario_id ORDER BY extraido_em DESC, empresa_id DESC) = 1
