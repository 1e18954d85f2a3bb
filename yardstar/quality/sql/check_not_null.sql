SELECT tabela, coluna, id, count(*) AS linhas
FROM ({extracted_cells})
WHERE valor IS NULL AND coluna NOT IN (
    'endereco_cidade', 'endereco_estado', 'data_cadastro', 'criado_em', 'ocupada', 'descricao_grupo', 'vaga_atual_id',
    'situacao_reserva', 'reserva_id', 'patio_devolucao_id', 'devolucao_real', 'valor_final', 'protecoes_extras',
    'emitida_em', 'pago_em', 'custo_evento', 'finalidade', 'enviado_em'
)
GROUP BY ALL
