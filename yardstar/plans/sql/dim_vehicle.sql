SELECT *
FROM (
    SELECT veiculo_id AS veiculo_id_oltp, placa, chassi, marca, modelo, cor, ano_fabricacao, cambio, possui_ar_cond,
           situacao AS situacao_atual_oltp, nome_grupo AS nome_grupo_veiculo,
           descricao_grupo AS descricao_grupo_veiculo, tarifa_diaria_base AS tarifa_diaria_base_grupo,
           if(empresa_id = 'Empresa Galeao', 'Propria', 'Externa') AS origem_frota
    FROM ({current_vehicles}) JOIN ({current_groups}) USING (grupo_id, empresa_id)
)
WHERE COLUMNS(* EXCLUDE (descricao_grupo_veiculo)) IS NOT NULL
