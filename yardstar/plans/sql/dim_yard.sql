SELECT patio_id AS patio_id_oltp, nome AS nome_patio, endereco AS endereco_patio,
       if(has_city, left(regexp_extract(endereco, ',([^,-]*)', 1), 100), NULL) AS cidade_patio,
       if(has_city, left(regexp_extract(endereco, '-([^-]*)', 1), 50), NULL) AS estado_patio
FROM (SELECT *, regexp_matches(endereco, ', .* - ', 's') AS has_city FROM ({current_yards}))
WHERE nome IS NOT NULL AND endereco IS NOT NULL
