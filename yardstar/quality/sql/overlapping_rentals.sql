WITH periods AS (
    SELECT locacao_id, veiculo_id, retirada_real AS inicio, coalesce(devolucao_real, TIMESTAMP '2025-10-01') AS fim
    FROM ({current_rentals})
    WHERE fim > inicio
)
SELECT a.locacao_id AS locacao_a, b.locacao_id AS locacao_b, veiculo_id, greatest(a.inicio, b.inicio) AS inicio,
       least(a.fim, b.fim) AS fim
FROM periods a JOIN periods b USING (veiculo_id)
WHERE a.locacao_id < b.locacao_id AND a.inicio < b.fim AND b.inicio < a.fim
