WITH old AS (WITH {early_extracts} FROM ({dim_yard})),
new AS ({dim_yard})
SELECT *, if(patio_id_oltp IN (SELECT patio_id_oltp FROM old), 1, 2) AS carga FROM new
UNION ALL
SELECT *, 1 FROM old ANTI JOIN new USING (patio_id_oltp)
