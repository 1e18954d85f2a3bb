WITH changes AS (
    SELECT *, [nome_completo, cpf_cnpj, tipo_pessoa, email, telefone, endereco_cidade, endereco_estado] AS state
    FROM (SELECT DISTINCT * FROM clientes)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY empresa_id, cliente_id ORDER BY extraido_em)
)
SELECT empresa_id, cliente_id, (row_number() OVER life)::INT AS versao, nome_completo, cpf_cnpj, tipo_pessoa, email,
       telefone, endereco_cidade, endereco_estado, extraido_em AS inicio_validade,
       lead(extraido_em) OVER life AS fim_validade
FROM changes
WINDOW life AS (PARTITION BY empresa_id, cliente_id ORDER BY extraido_em)
