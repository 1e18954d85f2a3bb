SELECT (4 - bit_count(grouping(ano, mes, origem_frota, grupo_veiculo)))::INT AS nivel, ano, mes, origem_frota,
       grupo_veiculo, count(*) AS locacoes, count(valor_final) AS faturadas,
       sum(valor_previsto)::DECIMAL(20, 2) AS valor_previsto, sum(valor_final)::DECIMAL(20, 2) AS valor_final
FROM (
    SELECT *, year(data_retirada)::INT AS ano, month(data_retirada)::INT AS mes, nome_grupo_veiculo AS grupo_veiculo
    FROM ({fact_rental}) JOIN ({dim_vehicle}) ON veiculo_id_oltp = veiculo_id
)
GROUP BY ROLLUP (ano, mes, origem_frota, grupo_veiculo)
HAVING count(*) > 0
