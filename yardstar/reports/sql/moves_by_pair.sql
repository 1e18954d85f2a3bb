SELECT a.nome_patio AS patio_origem, b.nome_patio AS patio_destino, count(*) AS quantidade_movimentos
FROM ({fact_yard_movement})
JOIN ({dim_yard}) a ON a.patio_id_oltp = patio_origem_id
JOIN ({dim_yard}) b ON b.patio_id_oltp = patio_destino_id
GROUP BY ALL
