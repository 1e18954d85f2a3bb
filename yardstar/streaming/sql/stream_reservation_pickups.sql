SELECT DISTINCT reserva_id, locacao_id, retirada_prevista, retirada_real,
       floor(date_diff('microsecond', retirada_prevista, retirada_real) / 60e6)::BIGINT AS atraso_minutos
FROM reservas JOIN locacoes USING (reserva_id)
WHERE retirada_real BETWEEN retirada_prevista - INTERVAL 24 HOURS AND retirada_prevista + INTERVAL 24 HOURS
