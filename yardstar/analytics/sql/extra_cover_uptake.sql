WITH rentals AS ({current_rentals}), covers AS (
    SELECT DISTINCT empresa_id, locacao_id, lower(trim(unnest(string_split(protecoes_extras, ';')), ' ')) AS protecao
    FROM rentals
)
SELECT empresa_id, protecao, count(*) AS locacoes,
       (round(count(*) * 10000 / any_value(total)) / 100)::DECIMAL(5, 2) AS percentual
FROM covers JOIN (SELECT empresa_id, count(*) AS total FROM rentals GROUP BY ALL) USING (empresa_id)
WHERE protecao != ''
GROUP BY empresa_id, protecao
