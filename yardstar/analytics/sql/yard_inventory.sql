SELECT patio_id, nome_grupo_veiculo AS grupo_veiculo, v.marca, v.modelo, v.cambio,
       if(v.empresa_id = y.empresa_id, 'Propria', 'Externa') AS origem, count(*) AS veiculos,
       count(*) FILTER (situacao = 'Disponível') AS disponiveis
FROM ({current_vehicles}) v
JOIN ({dim_vehicle}) ON veiculo_id_oltp = veiculo_id
JOIN ({current_spaces}) ON vaga_id = vaga_atual_id
JOIN ({current_yards}) y USING (patio_id)
WHERE patio_id IN (SELECT patio_id_oltp FROM ({dim_yard}))
GROUP BY ALL
