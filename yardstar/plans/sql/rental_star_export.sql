SELECT locacao_id_oltp, data_retirada, isodow(data_retirada) >= 6 AS retirada_fim_de_semana,
       isodow(data_devolucao_real) >= 6 AS devolucao_fim_de_semana, c.tipo_pessoa, cidade_cliente, cnh_categoria,
       placa, nome_grupo_veiculo AS grupo_veiculo, origem_frota, a.nome_patio AS patio_retirada,
       a.cidade_patio AS cidade_retirada, b.nome_patio AS patio_devolucao, b.cidade_patio AS cidade_devolucao,
       valor_final, duracao_em_dias_real
FROM ({fact_rental})
JOIN ({one_row_per_customer}) c USING (cliente_id)
JOIN ({dim_driver}) ON motorista_id_oltp = motorista_id
JOIN ({dim_vehicle}) ON veiculo_id_oltp = veiculo_id
JOIN ({dim_yard}) a ON a.patio_id_oltp = patio_retirada_id
LEFT JOIN ({dim_yard}) b ON b.patio_id_oltp = patio_devolucao_id
