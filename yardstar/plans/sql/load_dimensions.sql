WITH old AS (
    WITH {early_extracts}, {first_dimensions}
    SELECT 'dim_cliente' AS tabela, to_json(customers) AS linha FROM customers
    UNION ALL SELECT 'dim_motorista', to_json(drivers) FROM drivers
    UNION ALL SELECT 'dim_patio', to_json(yards) FROM yards
    UNION ALL SELECT 'dim_veiculo', to_json(vehicles) FROM vehicles
), new AS (
    WITH {merged_dimensions}
    SELECT 'dim_cliente' AS tabela, carga, to_json(struct_pack(*COLUMNS(* EXCLUDE (carga)))) AS linha FROM customers
    UNION ALL SELECT 'dim_motorista', carga, to_json(struct_pack(*COLUMNS(* EXCLUDE (carga)))) FROM drivers
    UNION ALL SELECT 'dim_patio', carga, to_json(struct_pack(*COLUMNS(* EXCLUDE (carga)))) FROM yards
    UNION ALL SELECT 'dim_veiculo', carga, to_json(struct_pack(*COLUMNS(* EXCLUDE (carga)))) FROM vehicles
)
SELECT tabela, count(*) FILTER (carga = 1) AS antes, count(*) FILTER (carga = 2) AS inseridas,
       count(*) FILTER (carga = 1 AND linha NOT IN (SELECT linha FROM old)) AS alteradas, count(carga) AS depois
FROM (SELECT unnest(['dim_cliente', 'dim_motorista', 'dim_patio', 'dim_veiculo']) AS tabela)
LEFT JOIN new USING (tabela)
GROUP BY tabela
UNION ALL SELECT 'dim_tempo', 2192, 0, 0, 2192
