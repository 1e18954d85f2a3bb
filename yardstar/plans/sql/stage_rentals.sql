SELECT *, NULL::BIGINT AS remessa_id FROM locacoes
UNION ALL
SELECT campos['locacao_id']::BIGINT, campos['reserva_id']::BIGINT, campos['cliente_id']::BIGINT,
       campos['motorista_id']::BIGINT, campos['veiculo_id']::BIGINT, campos['patio_retirada_id']::BIGINT,
       campos['patio_devolucao_id']::BIGINT, campos['retirada_real']::TIMESTAMP,
       campos['devolucao_prevista']::TIMESTAMP, campos['devolucao_real']::TIMESTAMP,
       campos['valor_previsto']::DECIMAL(10, 2), campos['valor_final']::DECIMAL(10, 2),
       campos['protecoes_extras'], empresa_id, extraido_em, remessa_id
FROM ({accepted_records}) WHERE tabela = 'locacoes'
