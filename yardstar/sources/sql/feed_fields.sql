-- One row per field of each feed record that is a JSON object. Of a repeated field the last counts.
SELECT remessa_id, tabela, campo, texto
FROM (
    SELECT remessa_id, tabela, unnest(json_keys(objeto)) AS campo, unnest(objeto ->> '$.*') AS texto,
           generate_subscripts(json_keys(objeto), 1) AS lugar
    FROM (SELECT *, try_cast(registro AS JSON) AS objeto FROM remessas)
    WHERE json_type(objeto) = 'OBJECT'
)
QUALIFY lugar = max(lugar) OVER (PARTITION BY remessa_id, campo)
