SELECT cliente_id AS cliente_id_oltp, tipo_pessoa, nome_completo, first_value(cpf_cnpj) OVER life AS cpf_cnpj, email,
       telefone, endereco_cidade AS cidade_cliente, endereco_estado AS estado_cliente, data_cadastro, empresa_id
FROM clientes
WHERE tipo_pessoa IS NOT NULL AND nome_completo IS NOT NULL
WINDOW life AS (PARTITION BY cliente_id, tipo_pessoa ORDER BY extraido_em, empresa_id)
QUALIFY lead(cliente_id) OVER life IS NULL
