WITH {first_dimensions}, run AS (SELECT TIMESTAMP '2025-10-01')
SELECT 'locacoes' AS tabela, locacao_id AS id, empresa_id,
       CASE WHEN (year(retirada_real) BETWEEN 2020 AND 2025) IS NOT TRUE THEN 'retirada_real'
            WHEN (year(devolucao_prevista) BETWEEN 2020 AND 2025) IS NOT TRUE THEN 'devolucao_prevista'
            WHEN (cliente_id IN (SELECT cliente_id_oltp FROM customers)) IS NOT TRUE THEN 'cliente_id'
            WHEN (motorista_id IN (SELECT motorista_id_oltp FROM drivers)) IS NOT TRUE THEN 'motorista_id'
            WHEN (veiculo_id IN (SELECT veiculo_id_oltp FROM vehicles)) IS NOT TRUE THEN 'veiculo_id'
            WHEN (patio_retirada_id IN (SELECT patio_id_oltp FROM yards)) IS NOT TRUE THEN 'patio_retirada_id'
            ELSE 'valor_previsto' END AS motivo
FROM ({current_rentals})
WHERE locacao_id NOT IN (SELECT locacao_id_oltp FROM ({rental_rows}))
UNION ALL
SELECT 'reservas', reserva_id, empresa_id,
       CASE WHEN (year(criado_em) BETWEEN 2020 AND 2025) IS NOT TRUE THEN 'criado_em'
            WHEN (year(retirada_prevista) BETWEEN 2020 AND 2025) IS NOT TRUE THEN 'retirada_prevista'
            WHEN (year(devolucao_prevista) BETWEEN 2020 AND 2025) IS NOT TRUE THEN 'devolucao_prevista'
            WHEN (cliente_id IN (SELECT cliente_id_oltp FROM customers)) IS NOT TRUE THEN 'cliente_id'
            WHEN (nome_grupo IN (SELECT nome_grupo_veiculo FROM vehicles)) IS NOT TRUE THEN 'grupo_id'
            WHEN (patio_retirada_id IN (SELECT patio_id_oltp FROM yards)) IS NOT TRUE THEN 'patio_retirada_id'
            ELSE 'situacao_reserva' END
FROM ({current_reservations}) LEFT JOIN ({current_groups}) USING (grupo_id, empresa_id)
WHERE reserva_id NOT IN (SELECT reserva_id_oltp FROM ({reservation_rows}))
