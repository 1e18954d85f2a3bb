WITH spaces AS (
    SELECT patio_id, vaga_id, ocupada IS TRUE AS taken,
           (SELECT count(*) FROM ({current_vehicles}) WHERE vaga_atual_id = s.vaga_id) AS claims
    FROM ({current_spaces}) s
)
SELECT *, (round(ocupadas * 10000 / nullif(vagas, 0)) / 100)::DECIMAL(5, 2) AS percentual_ocupacao
FROM (
    SELECT patio_id, count(vaga_id) AS vagas, count(*) FILTER (taken) AS ocupadas,
           count(*) FILTER (taken AND claims = 0) AS ocupadas_sem_veiculo,
           count(*) FILTER (NOT taken AND claims > 0) AS livres_com_veiculo, count(*) FILTER (claims > 1) AS disputadas
    FROM ({current_yards}) LEFT JOIN spaces USING (patio_id)
    GROUP BY patio_id
)
