SELECT 'dim_tempo' AS tabela, 2192::BIGINT AS linhas
UNION ALL SELECT 'dim_cliente', count(*) FROM ({dim_customer})
UNION ALL SELECT 'dim_motorista', count(*) FROM ({dim_driver})
UNION ALL SELECT 'dim_patio', count(*) FROM ({dim_yard})
UNION ALL SELECT 'dim_veiculo', count(*) FROM ({dim_vehicle})
UNION ALL SELECT 'fato_locacao', count(*) FROM ({fact_rental})
UNION ALL SELECT 'fato_reserva', count(*) FROM ({fact_reservation})
UNION ALL SELECT 'fato_movimentacao_patio', count(*) FROM ({fact_yard_movement})
UNION ALL SELECT 'report_yard_control', count(*) FROM ({report_yard_control})
UNION ALL SELECT 'report_active_rentals', count(*) FROM ({report_active_rentals})
UNION ALL SELECT 'report_reservations', count(*) FROM ({report_reservations})
UNION ALL SELECT 'report_top_groups', count(*) FROM ({report_top_groups})
UNION ALL SELECT 'transition_matrix', count(*) FROM ({transition_matrix})
