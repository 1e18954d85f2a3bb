SELECT *, NULL::BIGINT AS remessa_id FROM clientes
UNION ALL
SELECT campos['cliente_id']::BIGINT, campos['nome_completo'], campos['cpf_cnpj'], campos['tipo_pessoa'],
       campos['email'], campos['telefone'], campos['endereco_cidade'], campos['endereco_estado'],
       campos['data_cadastro']::TIMESTAMP, empresa_id, extraido_em, remessa_id
FROM ({accepted_records}) WHERE tabela = 'clientes'
