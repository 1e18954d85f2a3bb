-- The newest row of each vehicle.
SELECT * FROM veiculos
QUALIFY row_number() OVER (PARTITION BY veiculo_id ORDER BY extraido_em DESC, empresa_id DESC) = 1
