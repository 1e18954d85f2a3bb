WITH old AS (WITH {early_extracts}, {first_dimensions} FROM ({movement_rows})),
new AS (WITH {merged_dimensions} FROM ({movement_rows}))
SELECT *, 1 AS carga FROM old
UNION ALL
SELECT *, 2 FROM new ANTI JOIN old USING (locacao_id_oltp)
