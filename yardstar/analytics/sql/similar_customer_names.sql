WITH people AS (
    SELECT cliente_id, empresa_id, lower(regexp_replace(strip_accents(nome_completo), '[^A-Za-z]', '', 'g')) AS name
    FROM ({current_customers})
    WHERE tipo_pessoa = 'F' AND length(name) >= 8
)
SELECT a.cliente_id AS cliente_a, b.cliente_id AS cliente_b, levenshtein(a.name, b.name)::INT AS distancia
FROM people a JOIN people b ON left(a.name, 4) = left(b.name, 4) OR right(a.name, 4) = right(b.name, 4)
WHERE a.cliente_id < b.cliente_id AND a.empresa_id != b.empresa_id AND distancia <= 1
