WITH earned AS (SELECT veiculo_id, count(*) AS n, sum(valor_final) AS total FROM ({current_rentals}) GROUP BY ALL),
spent AS (
    SELECT veiculo_id, sum(custo_evento) FILTER (tipo_evento = 'Avaria') AS damage,
           sum(custo_evento) FILTER (tipo_evento IS DISTINCT FROM 'Avaria') AS other
    FROM ({current_service_records}) GROUP BY ALL
)
SELECT veiculo_id, coalesce(n, 0) AS locacoes, coalesce(total, 0)::DECIMAL(20, 2) AS receita,
       coalesce(damage, 0)::DECIMAL(20, 2) AS custo_avarias, coalesce(other, 0)::DECIMAL(20, 2) AS custo_outros,
       (receita - custo_avarias - custo_outros)::DECIMAL(20, 2) AS margem, rank() OVER (ORDER BY margem DESC) AS posicao
FROM ({current_vehicles}) LEFT JOIN earned USING (veiculo_id) LEFT JOIN spent USING (veiculo_id)
