WITH layouts(tabela, campos) AS (VALUES
    ('clientes', ['cliente_id', 'nome_completo', 'cpf_cnpj', 'tipo_pessoa', 'email', 'telefone',
                  'endereco_cidade', 'endereco_estado', 'data_cadastro']),
    ('reservas', ['reserva_id', 'cliente_id', 'grupo_id', 'patio_retirada_id', 'criado_em',
                  'retirada_prevista', 'devolucao_prevista', 'situacao_reserva']),
    ('locacoes', ['locacao_id', 'reserva_id', 'cliente_id', 'motorista_id', 'veiculo_id', 'patio_retirada_id',
                  'patio_devolucao_id', 'retirada_real', 'devolucao_prevista', 'devolucao_real',
                  'valor_previsto', 'valor_final']),
    ('acessorios', ['acessorio_id', 'nome_acessorio']),
    ('veiculos_acessorios', ['veiculo_id', 'acessorio_id'])
), widths(campo, largura) AS (VALUES
    ('nome_completo', 255), ('cpf_cnpj', 18), ('tipo_pessoa', 1), ('email', 100), ('telefone', 20),
    ('endereco_cidade', 100), ('endereco_estado', 50), ('situacao_reserva', 20), ('nome_acessorio', 100)
), faults AS (
    SELECT remessa_id, campo, list_position(campos, campo) AS lugar, length(rtrim(texto, ' ')) > largura AS too_long,
           CASE
               WHEN ends_with(campo, '_id') THEN NOT regexp_full_match(texto, '[0-9]{1,18}')
               WHEN starts_with(campo, 'valor_') THEN
                   NOT regexp_full_match(texto, '-?[0-9]+(\.[0-9]+)?') OR try_cast(texto AS DECIMAL(38, 2)) IS NULL
                   OR abs(try_cast(texto AS DECIMAL(38, 2))) >= 100000000
               WHEN regexp_matches(campo, '^(data|criado|retirada|devolucao)_') THEN
                   try_cast(texto AS TIMESTAMP)::VARCHAR IS DISTINCT FROM texto OR length(texto) != 19
           END AS mistyped
    FROM ({feed_fields}) JOIN layouts USING (tabela) LEFT JOIN widths USING (campo)
    WHERE texto IS NOT NULL AND list_contains(campos, campo)
), first_faults AS (
    SELECT remessa_id, arg_min(campo, lugar) FILTER (mistyped) AS mistyped,
           arg_min(campo, lugar) FILTER (too_long) AS too_long
    FROM faults GROUP BY remessa_id
)
SELECT remessa_id,
       CASE WHEN campos IS NULL THEN 'tabela'
            WHEN json_type(try_cast(registro AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'json'
            WHEN mistyped IS NOT NULL THEN 'tipo'
            WHEN too_long IS NOT NULL THEN 'largura'
            ELSE 'ok' END AS resultado,
       coalesce(mistyped, too_long) AS campo
FROM remessas LEFT JOIN layouts USING (tabela) LEFT JOIN first_faults USING (remessa_id)
