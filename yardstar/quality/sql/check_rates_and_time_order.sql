SELECT *, count(*) AS linhas
FROM (
    SELECT 'grupos_veiculos' AS tabela, 'tarifa_diaria_base' AS coluna, grupo_id AS id
    FROM grupos_veiculos WHERE NOT tarifa_diaria_base > 0
    UNION ALL
    SELECT 'reservas', 'devolucao_prevista', reserva_id FROM reservas WHERE NOT devolucao_prevista > retirada_prevista
    UNION ALL
    SELECT 'locacoes', 'devolucao_prevista', locacao_id FROM locacoes WHERE NOT devolucao_prevista > retirada_real
    UNION ALL
    SELECT 'locacoes', 'devolucao_real', locacao_id FROM locacoes WHERE NOT devolucao_real > retirada_real
)
GROUP BY ALL
