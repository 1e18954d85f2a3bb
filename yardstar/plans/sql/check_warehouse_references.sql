WITH links(tabela, colunas) AS (VALUES
    ('dim_motorista', ['sk_cliente_responsavel']),
    ('fato_locacao', ['sk_tempo_retirada', 'sk_tempo_devolucao_prevista', 'sk_tempo_devolucao_real', 'sk_cliente',
                      'sk_motorista', 'sk_veiculo', 'sk_patio_retirada', 'sk_patio_devolucao']),
    ('fato_reserva', ['sk_tempo_criacao_reserva', 'sk_tempo_retirada_prevista', 'sk_tempo_devolucao_prevista',
                      'sk_cliente', 'sk_veiculo_grupo', 'sk_patio_retirada']),
    ('fato_movimentacao_patio', ['sk_tempo_devolucao', 'sk_veiculo', 'sk_patio_origem', 'sk_patio_destino'])
), targets(tabela, valores) AS (
    SELECT 'dim_motorista', json_array(cliente_id_oltp || '/' || tipo_pessoa) FROM ({dim_driver})
    UNION ALL
    SELECT 'fato_locacao', json_array(data_retirada, data_devolucao_prevista, data_devolucao_real, cliente_id,
                                      motorista_id, veiculo_id, patio_retirada_id, patio_devolucao_id)
    FROM ({fact_rental})
    UNION ALL
    SELECT 'fato_reserva', json_array(data_criacao, data_retirada_prevista, data_devolucao_prevista, cliente_id,
                                      veiculo_grupo_id, patio_retirada_id)
    FROM ({fact_reservation})
    UNION ALL
    SELECT 'fato_movimentacao_patio', json_array(data_devolucao, veiculo_id, patio_origem_id, patio_destino_id)
    FROM ({fact_yard_movement})
)
SELECT tabela, coluna, count(valor) AS preenchidas, count(valores) - count(valor) AS nulas,
       count(DISTINCT valor) AS distintas, 0::BIGINT AS orfas
FROM (
    SELECT tabela, valores, unnest(colunas) AS coluna, unnest(valores ->> '$[*]') AS valor
    FROM links LEFT JOIN targets USING (tabela)
)
GROUP BY tabela, coluna
