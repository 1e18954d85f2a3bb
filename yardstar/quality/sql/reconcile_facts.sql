WITH stored_reservations AS (
    SELECT r.*, nome_grupo_veiculo AS grupo_veiculo
    FROM ({append_fact_reservation}) r JOIN ({upsert_dim_vehicle}) ON veiculo_id_oltp = veiculo_grupo_id
), sides AS (
    SELECT 'fato_locacao' AS tabela, locacao_id_oltp AS id, true AS is_stored, * FROM ({append_fact_rental})
    UNION ALL BY NAME
    SELECT 'fato_locacao' AS tabela, locacao_id_oltp AS id, false AS is_stored, * FROM ({fact_rental})
    UNION ALL BY NAME
    SELECT 'fato_reserva' AS tabela, reserva_id_oltp AS id, true AS is_stored, * FROM stored_reservations
    UNION ALL BY NAME
    SELECT 'fato_reserva' AS tabela, reserva_id_oltp AS id, false AS is_stored, * FROM ({fact_reservation})
    UNION ALL BY NAME
    SELECT 'fato_movimentacao_patio' AS tabela, locacao_id_oltp AS id, true AS is_stored, *
    FROM ({append_fact_yard_movement})
    UNION ALL BY NAME
    SELECT 'fato_movimentacao_patio' AS tabela, locacao_id_oltp AS id, false AS is_stored, *
    FROM ({fact_yard_movement})
), texts AS (
    SELECT tabela, id, is_stored, coalesce('=' || COLUMNS(* EXCLUDE (
        tabela, id, is_stored, carga, dias_restantes_para_devolucao, dias_ate_retirada_prevista, veiculo_grupo_id
    ))::VARCHAR, '')
    FROM sides
), compared AS (
    SELECT tabela, id, coluna, count(DISTINCT valor) > 1 AS differs,
           CASE WHEN count(*) = 2 THEN 'divergente' WHEN bool_or(is_stored) THEN 'excedente' ELSE 'ausente' END AS situacao
    FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (tabela, id, is_stored)) INTO NAME coluna VALUE valor)
    GROUP BY tabela, id, coluna
)
SELECT tabela, id, situacao, coalesce(list(coluna ORDER BY coluna) FILTER (differs), []) AS colunas
FROM compared
WHERE differs OR situacao != 'divergente'
GROUP BY ALL
