WITH old AS (WITH {early_extracts}, {first_dimensions}, run AS (SELECT TIMESTAMP '2025-07-01') FROM ({rental_rows})),
new AS (WITH {merged_dimensions}, run AS (SELECT TIMESTAMP '2025-10-01') FROM ({rental_rows})),
changes AS (FROM new EXCEPT FROM old)
SELECT *, if(locacao_id_oltp IN (SELECT locacao_id_oltp FROM old), 'alterada', 'inserida') AS acao FROM changes
UNION ALL
SELECT *, 'mantida' FROM old ANTI JOIN changes USING (locacao_id_oltp)
