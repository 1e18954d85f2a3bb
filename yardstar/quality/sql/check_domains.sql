WITH domains(coluna, allowed) AS (VALUES
    ('tipo_pessoa', ['F', 'J']),
    ('cambio', ['Manual', 'Automática']),
    ('situacao', ['Disponível', 'Alugado', 'Manutenção']),
    ('situacao_reserva', ['Ativa', 'Cancelada', 'Concluída']),
    ('status_pago', ['Pendente', 'Pago', 'Atrasado']),
    ('tipo_evento', ['Manutenção Preventiva', 'Manutenção Corretiva', 'Revisão', 'Avaria']),
    ('finalidade', ['Propaganda', 'Entrega', 'Devolução'])
)
SELECT tabela, coluna, id, valor, count(*) AS linhas
FROM ({extracted_cells}) JOIN domains USING (coluna)
WHERE NOT list_contains(allowed, valor)
GROUP BY ALL
