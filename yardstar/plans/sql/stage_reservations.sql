SELECT *, NULL::BIGINT AS remessa_id FROM reservas
UNION ALL
SELECT campos['reserva_id']::BIGINT, campos['cliente_id']::BIGINT, campos['grupo_id']::BIGINT,
       campos['patio_retirada_id']::BIGINT, campos['criado_em']::TIMESTAMP, campos['retirada_prevista']::TIMESTAMP,
       campos['devolucao_prevista']::TIMESTAMP, campos['situacao_reserva'], empresa_id, extraido_em, remessa_id
FROM ({accepted_records}) WHERE tabela = 'reservas'
