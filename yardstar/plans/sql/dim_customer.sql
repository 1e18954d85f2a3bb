SELECT cliente_id AS cliente_id_oltp, tipo_pessoa, nome_completo, cpf_cnpj, email, telefone,
       endereco_cidade AS cidade_cliente, endereco_estado AS estado_cliente, data_cadastro, empresa_id
FROM clientes
QUALIFY row_number() OVER (PARTITION BY cliente_id, tipo_pessoa ORDER BY extraido_em DESC, empresa_id DESC) = 1
    AND tipo_pessoa IS NOT NULL AND nome_completo IS NOT NULL
