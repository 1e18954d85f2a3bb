-- One row per value of every typed row, as text.
SELECT 'clientes' AS tabela, * FROM (SELECT cliente_id AS id, COLUMNS(*)::VARCHAR FROM clientes)
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE (id))))
UNION ALL
SELECT 'motoristas', * FROM (SELECT motorista_id AS id, COLUMNS(*)::VARCHAR FROM motoristas)
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE (id))))
UNION ALL
SELECT 'patios', * FROM (SELECT patio_id AS id, COLUMNS(*)::VARCHAR FROM patios)
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE (id))))
UNION ALL
SELECT 'vagas', * FROM (SELECT vaga_id AS id, COLUMNS(*)::VARCHAR FROM vagas)
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE (id))))
UNION ALL
SELECT 'grupos_veiculos', * FROM (SELECT grupo_id AS id, COLUMNS(*)::VARCHAR FROM grupos_veiculos)
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE (id))))
UNION ALL
SELECT 'veiculos', * FROM (SELECT veiculo_id AS id, COLUMNS(*)::VARCHAR FROM veiculos)
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE (id))))
UNION ALL
SELECT 'reservas', * FROM (SELECT reserva_id AS id, COLUMNS(*)::VARCHAR FROM reservas)
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE (id))))
UNION ALL
SELECT 'locacoes', * FROM (SELECT locacao_id AS id, COLUMNS(*)::VARCHAR FROM locacoes)
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE (id))))
UNION ALL
SELECT 'cobrancas', * FROM (SELECT cobranca_id AS id, COLUMNS(*)::VARCHAR FROM cobrancas)
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE (id))))
UNION ALL
SELECT 'prontuarios_veiculos', * FROM (SELECT prontuario_id AS id, COLUMNS(*)::VARCHAR FROM prontuarios_veiculos)
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE (id))))
UNION ALL
SELECT 'fotos_veiculos', * FROM (SELECT foto_id AS id, COLUMNS(*)::VARCHAR FROM fotos_veiculos)
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE (id))))
