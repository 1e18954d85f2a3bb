WITH versions(tabela, coluna, valor, id, empresa_id, extraido_em) AS (
    SELECT 'clientes', 'cpf_cnpj', cpf_cnpj, cliente_id, empresa_id, extraido_em FROM clientes
    UNION ALL SELECT 'clientes', 'email', email, cliente_id, empresa_id, extraido_em FROM clientes
    UNION ALL SELECT 'motoristas', 'cnh', cnh, motorista_id, empresa_id, extraido_em FROM motoristas
    UNION ALL SELECT 'patios', 'nome', nome, patio_id, empresa_id, extraido_em FROM patios
    UNION ALL SELECT 'vagas', 'patio_id/codigo', patio_id || '/' || codigo, vaga_id, empresa_id, extraido_em
              FROM vagas
    UNION ALL SELECT 'grupos_veiculos', 'nome_grupo', nome_grupo, grupo_id, empresa_id, extraido_em FROM grupos_veiculos
    UNION ALL SELECT 'veiculos', 'placa', placa, veiculo_id, empresa_id, extraido_em FROM veiculos
    UNION ALL SELECT 'veiculos', 'chassi', chassi, veiculo_id, empresa_id, extraido_em FROM veiculos
    UNION ALL SELECT 'veiculos', 'vaga_atual_id', vaga_atual_id::VARCHAR, veiculo_id, empresa_id, extraido_em
              FROM veiculos
    UNION ALL SELECT 'locacoes', 'reserva_id', reserva_id::VARCHAR, locacao_id, empresa_id, extraido_em FROM locacoes
), entities AS (
    FROM versions QUALIFY row_number() OVER (PARTITION BY tabela, coluna, id, empresa_id ORDER BY extraido_em DESC) = 1
)
SELECT tabela, coluna, valor, count(*) AS entidades, count(DISTINCT empresa_id) AS empresas
FROM entities
WHERE valor IS NOT NULL
GROUP BY ALL
HAVING entidades > 1
