WITH stored AS (
    SELECT 'fato_locacao' AS tabela, carga FROM ({append_fact_rental})
    UNION ALL SELECT 'fato_reserva', carga FROM ({append_fact_reservation})
    UNION ALL SELECT 'fato_movimentacao_patio', carga FROM ({append_fact_yard_movement})
), sent AS (
    SELECT unnest(['fato_locacao', 'fato_movimentacao_patio']) AS tabela, locacao_id AS id, extraido_em FROM locacoes
    UNION ALL SELECT 'fato_reserva', reserva_id, extraido_em FROM reservas
), loads AS (
    SELECT tabela, unnest([1, 2]) AS carga
    FROM (SELECT unnest(['fato_locacao', 'fato_reserva', 'fato_movimentacao_patio']) AS tabela)
)
SELECT *, vistas - ignoradas - inseridas AS fora
FROM (
    SELECT tabela, carga,
           (SELECT count(DISTINCT id) FROM sent
            WHERE sent.tabela = l.tabela AND (l.carga = 2 OR extraido_em < TIMESTAMP '2025-07-01')) AS vistas,
           (SELECT count(*) FROM stored s WHERE s.tabela = l.tabela AND s.carga < l.carga) AS ignoradas,
           (SELECT count(*) FROM stored s WHERE s.tabela = l.tabela AND s.carga = l.carga) AS inseridas
    FROM loads l
)
