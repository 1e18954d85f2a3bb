WITH old AS (
    WITH {early_extracts}, {first_dimensions}, run AS (SELECT TIMESTAMP '2025-07-01') FROM ({reservation_rows})
),
new AS (WITH {merged_dimensions}, run AS (SELECT TIMESTAMP '2025-10-01') FROM ({reservation_rows}))
SELECT * EXCLUDE (grupo_veiculo), 1 AS carga FROM old
UNION ALL
SELECT * EXCLUDE (grupo_veiculo), 2 FROM new ANTI JOIN old USING (reserva_id_oltp)
