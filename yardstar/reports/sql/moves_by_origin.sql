SELECT nome_patio AS patio_origem, count(*) AS total_movimentos_origem
FROM ({fact_yard_movement}) JOIN ({dim_yard}) ON patio_id_oltp = patio_origem_id
GROUP BY ALL
