-- The table, id, company and extraction time of every typed row.
SELECT 'clientes' AS tabela, cliente_id AS id, empresa_id, extraido_em FROM clientes
UNION ALL SELECT 'motoristas', motorista_id, empresa_id, extraido_em FROM motoristas
UNION ALL SELECT 'patios', patio_id, empresa_id, extraido_em FROM patios
UNION ALL SELECT 'vagas', vaga_id, empresa_id, extraido_em FROM vagas
UNION ALL SELECT 'grupos_veiculos', grupo_id, empresa_id, extraido_em FROM grupos_veiculos
UNION ALL SELECT 'veiculos', veiculo_id, empresa_id, extraido_em FROM veiculos
UNION ALL SELECT 'reservas', reserva_id, empresa_id, extraido_em FROM reservas
UNION ALL SELECT 'locacoes', locacao_id, empresa_id, extraido_em FROM locacoes
UNION ALL SELECT 'cobrancas', cobranca_id, empresa_id, extraido_em FROM cobrancas
UNION ALL SELECT 'prontuarios_veiculos', prontuario_id, empresa_id, extraido_em FROM prontuarios_veiculos
UNION ALL SELECT 'fotos_veiculos', foto_id, empresa_id, extraido_em FROM fotos_veiculos
