WITH old AS (WITH {early_extracts} FROM ({dim_driver})),
new AS (WITH customers AS ({upsert_dim_customer}) FROM ({driver_rows}))
SELECT *, if(motorista_id_oltp IN (SELECT motorista_id_oltp FROM old), 1, 2) AS carga FROM new
UNION ALL
SELECT *, 1 FROM old ANTI JOIN new USING (motorista_id_oltp)
