SELECT 'report_yard_control' AS relatorio, count(*) AS linhas,
       coalesce(sum(quantidade_veiculos_no_patio), 0)::BIGINT AS soma
FROM ({report_yard_control})
UNION ALL
SELECT 'report_active_rentals', count(*), coalesce(sum(total_alugueis_ativos), 0)::BIGINT
FROM ({report_active_rentals})
UNION ALL
SELECT 'report_reservations', count(*), coalesce(sum(total_reservas), 0)::BIGINT
FROM ({report_reservations})
UNION ALL
SELECT 'report_top_groups', count(*), coalesce(sum(quantidade_alugueis), 0)::BIGINT
FROM ({report_top_groups})
UNION ALL
SELECT 'transition_matrix', count(*), coalesce(sum(quantidade_movimentos), 0)::BIGINT
FROM ({transition_matrix})
