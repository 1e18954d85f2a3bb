WITH old AS (WITH {early_extracts}, {first_dimensions}, run AS (SELECT TIMESTAMP '2025-07-01') FROM ({rental_rows})),
new AS (WITH {merged_dimensions}, run AS (SELECT TIMESTAMP '2025-10-01') FROM ({rental_rows}))
SELECT *, 1 AS carga FROM old
UNION ALL
SELECT *, 2 FROM new ANTI JOIN old USING (locacao_id_oltp)
