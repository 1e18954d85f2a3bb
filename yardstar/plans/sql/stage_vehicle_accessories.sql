SELECT campos['veiculo_id']::BIGINT AS veiculo_id, campos['acessorio_id']::BIGINT AS acessorio_id,
       empresa_id, extraido_em, remessa_id
FROM ({accepted_records}) WHERE tabela = 'veiculos_acessorios'
