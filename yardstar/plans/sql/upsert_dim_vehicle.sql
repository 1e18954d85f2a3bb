WITH old AS (WITH {early_extracts} FROM ({dim_vehicle})),
new AS ({dim_vehicle})
SELECT *, if(veiculo_id_oltp IN (SELECT veiculo_id_oltp FROM old), 1, 2) AS carga FROM new
UNION ALL
SELECT *, 1 FROM old ANTI JOIN new USING (veiculo_id_oltp)
