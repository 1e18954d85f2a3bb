WITH parents(coluna, parent) AS (VALUES
    ('cliente_id', 'clientes'), ('motorista_id', 'motoristas'), ('patio_id', 'patios'),
    ('patio_retirada_id', 'patios'), ('patio_devolucao_id', 'patios'), ('vaga_atual_id', 'vagas'),
    ('grupo_id', 'grupos_veiculos'), ('veiculo_id', 'veiculos'), ('reserva_id', 'reservas'), ('locacao_id', 'locacoes')
)
SELECT tabela, coluna, valor::BIGINT AS valor, count(*) AS linhas
FROM ({extracted_cells}) JOIN parents USING (coluna)
ANTI JOIN ({extracted_ids}) known ON known.tabela = parent AND known.id::VARCHAR = valor
WHERE valor IS NOT NULL
GROUP BY ALL
