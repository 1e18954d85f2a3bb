WITH moves AS (
    SELECT nome_grupo_veiculo AS grupo_veiculo, year(data_devolucao)::INT AS ano,
           quarter(data_devolucao)::INT AS trimestre, patio_origem_id, patio_destino_id
    FROM ({fact_yard_movement}) JOIN ({dim_vehicle}) ON veiculo_id_oltp = veiculo_id
)
SELECT grupo_veiculo, ano, trimestre, patio_origem_id, patio_destino_id, movimentos, total_origem,
       (round(movimentos * 10000 / total_origem) / 100)::DECIMAL(5, 2) AS percentual,
       (round(pair * 10000 / origin) / 100)::DECIMAL(5, 2) AS percentual_geral
FROM (SELECT *, count(*) AS movimentos FROM moves GROUP BY ALL)
NATURAL JOIN (SELECT * EXCLUDE (patio_destino_id), count(*) AS total_origem FROM moves GROUP BY ALL)
NATURAL JOIN (SELECT patio_origem_id, patio_destino_id, count(*) AS pair FROM moves GROUP BY ALL)
NATURAL JOIN (SELECT patio_origem_id, count(*) AS origin FROM moves GROUP BY ALL)
