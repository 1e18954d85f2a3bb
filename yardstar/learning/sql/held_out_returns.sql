-- The rentals that the late-return model scores, and what became of them.
SELECT locacao_id, devolucao_real > devolucao_prevista AS atrasou
FROM ({current_rentals})
WHERE retirada_real >= TIMESTAMP '2025-07-01' AND atrasou IS NOT NULL
