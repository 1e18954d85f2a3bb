-- The reservations that the cancellation model scores, and what became of them.
SELECT reserva_id, situacao_reserva = 'Cancelada' AS cancelada
FROM ({current_reservations})
WHERE retirada_prevista >= TIMESTAMP '2025-07-01' AND criado_em IS NOT NULL AND devolucao_prevista IS NOT NULL
  AND situacao_reserva IN ('Cancelada', 'Concluída')
