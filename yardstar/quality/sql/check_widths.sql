WITH widths(coluna, largura) AS (VALUES
    ('nome_completo', 255), ('cpf_cnpj', 18), ('tipo_pessoa', 1), ('email', 100), ('telefone', 20),
    ('endereco_cidade', 100), ('endereco_estado', 50), ('cnh', 11), ('cnh_categoria', 5), ('nome', 100),
    ('endereco', 255), ('codigo', 20), ('nome_grupo', 50), ('placa', 10), ('chassi', 17), ('marca', 50),
    ('modelo', 50), ('cor', 30), ('cambio', 20), ('situacao', 20), ('situacao_reserva', 20), ('status_pago', 20),
    ('tipo_evento', 50), ('caminho_imagem', 255), ('finalidade', 50), ('empresa_id', 50)
)
SELECT tabela, coluna, id, count(*) AS linhas, max(length(rtrim(valor, ' ')))::INT AS comprimento
FROM ({extracted_cells}) JOIN widths USING (coluna)
WHERE length(rtrim(valor, ' ')) > largura
GROUP BY ALL
