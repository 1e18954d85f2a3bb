WITH {first_dimensions}, run AS (SELECT TIMESTAMP '2025-10-01')
FROM ({rental_rows})
