WITH old AS (WITH {early_extracts} FROM ({dim_customer})), new AS ({dim_customer})
SELECT * REPLACE (first_value(cpf_cnpj) OVER loads AS cpf_cnpj, min(carga) OVER loads AS carga)
FROM (SELECT *, 1 AS carga FROM old UNION ALL SELECT *, 2 FROM new) both_loads
WINDOW loads AS (PARTITION BY cliente_id_oltp, tipo_pessoa ORDER BY both_loads.carga)
QUALIFY lead(both_loads.carga) OVER loads IS NULL
