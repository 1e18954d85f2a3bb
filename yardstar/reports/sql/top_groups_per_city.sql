SELECT cidade_cliente,
       (row_number() OVER (PARTITION BY cidade_cliente ORDER BY quantidade_alugueis DESC, grupo_veiculo))::INT
           AS posicao,
       grupo_veiculo, quantidade_alugueis,
       (round(quantidade_alugueis * 10000 / sum(quantidade_alugueis) OVER (PARTITION BY cidade_cliente)) / 100)
           ::DECIMAL(5, 2) AS percentual
FROM ({report_top_groups})
QUALIFY posicao <= 3
