SELECT campos['acessorio_id']::BIGINT AS acessorio_id, campos['nome_acessorio'] AS nome_acessorio,
       campos['descricao_acessorio'] AS descricao_acessorio, empresa_id, extraido_em, remessa_id
FROM ({accepted_records}) WHERE tabela = 'acessorios'
