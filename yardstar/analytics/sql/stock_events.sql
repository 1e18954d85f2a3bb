-- Everything that adds a vehicle to a yard's stock or takes one, from now on and in order. The stock itself comes first.
WITH standing AS (
    SELECT veiculo_id, patio_id FROM ({current_vehicles}) JOIN ({current_spaces}) ON vaga_id = vaga_atual_id
    WHERE situacao = 'Disponível' AND patio_id IN (SELECT patio_id_oltp FROM ({dim_yard}))
), last_rentals AS (
    FROM ({current_rentals}) WHERE retirada_real <= TIMESTAMP '2025-10-01'
    QUALIFY row_number() OVER (PARTITION BY veiculo_id ORDER BY retirada_real DESC, locacao_id DESC) = 1
), free AS (
    SELECT veiculo_id, patio_id, NULL::TIMESTAMP AS instant FROM standing
    UNION ALL
    SELECT veiculo_id, coalesce(patio_devolucao_id, patio_retirada_id), devolucao_prevista
    FROM last_rentals ANTI JOIN standing USING (veiculo_id)
    WHERE devolucao_real IS NULL AND devolucao_prevista >= TIMESTAMP '2025-10-01'
), coming AS (
    FROM ({current_reservations}) LEFT JOIN ({current_groups}) USING (grupo_id, empresa_id)
    WHERE situacao_reserva = 'Ativa' AND retirada_prevista >= TIMESTAMP '2025-10-01'
)
SELECT nome_grupo_veiculo, patio_id, instant, 1 AS change FROM free JOIN ({dim_vehicle}) ON veiculo_id_oltp = veiculo_id
UNION ALL
SELECT nome_grupo, patio_retirada_id, retirada_prevista, -1 FROM coming
UNION ALL
SELECT nome_grupo, patio_retirada_id, devolucao_prevista, 1 FROM coming WHERE devolucao_prevista > retirada_prevista
ORDER BY instant NULLS FIRST, change DESC
