WITH judged AS (
    SELECT *, CASE WHEN reserva_id IN (SELECT reserva_id FROM ({current_rentals})) THEN 'rented'
                   WHEN situacao_reserva = 'Cancelada' THEN 'cancelled'
                   WHEN retirada_prevista < TIMESTAMP '2025-10-01' THEN 'missed' ELSE 'ahead' END AS outcome
    FROM ({current_reservations})
    WHERE retirada_prevista IS NOT NULL AND patio_retirada_id IS NOT NULL
)
SELECT patio_retirada_id, date_trunc('month', retirada_prevista)::DATE AS mes, count(*) AS reservas,
       count(*) FILTER (outcome = 'rented') AS convertidas, count(*) FILTER (outcome = 'cancelled') AS canceladas,
       count(*) FILTER (outcome = 'missed') AS nao_retiradas, count(*) FILTER (outcome = 'ahead') AS futuras,
       sum(date_diff('microsecond', criado_em, retirada_prevista)) / 1e6 / 86400 / count(criado_em)
           AS antecedencia_media_dias
FROM judged
GROUP BY ALL
