SELECT remessa_id, reserva_id, cliente_id, grupo_id, patio_retirada_id,
       if(map_contains(campos, 'criado_em'), criado_em, TIMESTAMP '2025-10-01') AS criado_em,
       retirada_prevista, devolucao_prevista,
       if(map_contains(campos, 'situacao_reserva'), situacao_reserva, 'Ativa') AS situacao_reserva,
       2 - map_contains(campos, 'criado_em')::INT - map_contains(campos, 'situacao_reserva')::INT AS padroes
FROM ({stage_reservations}) JOIN ({accepted_records}) USING (remessa_id)
