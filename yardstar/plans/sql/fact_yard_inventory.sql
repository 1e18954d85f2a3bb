WITH days AS (SELECT range::DATE AS dia FROM range(DATE '2020-01-01', DATE '2025-10-01', INTERVAL 1 DAY)),
v AS (
    FROM days JOIN veiculos ON extraido_em::DATE <= dia
    QUALIFY row_number() OVER (PARTITION BY dia, veiculo_id ORDER BY extraido_em DESC, empresa_id DESC) = 1
), g AS (
    FROM days JOIN grupos_veiculos ON extraido_em::DATE <= dia
    QUALIFY row_number() OVER (PARTITION BY dia, grupo_id, empresa_id ORDER BY extraido_em DESC) = 1
), s AS (
    FROM days JOIN vagas ON extraido_em::DATE <= dia
    QUALIFY row_number() OVER (PARTITION BY dia, vaga_id ORDER BY extraido_em DESC, empresa_id DESC) = 1
), y AS (
    FROM days JOIN patios ON extraido_em::DATE <= dia
    QUALIFY row_number() OVER (PARTITION BY dia, patio_id ORDER BY extraido_em DESC, empresa_id DESC) = 1
)
SELECT v.dia, y.patio_id, nome_grupo AS grupo_veiculo, if(v.empresa_id = y.empresa_id, 'Propria', 'Externa') AS origem,
       count(*) AS veiculos, count(*) FILTER (situacao = 'Disponível') AS disponiveis
FROM v
JOIN g ON g.dia = v.dia AND g.grupo_id = v.grupo_id AND g.empresa_id = v.empresa_id
JOIN s ON s.dia = v.dia AND s.vaga_id = v.vaga_atual_id
JOIN y ON y.dia = v.dia AND y.patio_id = s.patio_id
WHERE COLUMNS([
    'placa', 'chassi', 'marca', 'modelo', 'cor', 'ano_fabricacao', 'cambio', 'possui_ar_cond', 'situacao',
    'nome_grupo', 'tarifa_diaria_base', 'nome', 'endereco'
]) IS NOT NULL
GROUP BY ALL
