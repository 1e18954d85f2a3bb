SELECT veiculo_id, evento, momento, patio_id, locacao_id
FROM (
    SELECT *, 'retirada' AS evento, retirada_real AS momento, patio_retirada_id AS patio_id FROM locacoes
    UNION ALL SELECT *, 'devolucao', devolucao_real, patio_devolucao_id FROM locacoes
)
WHERE veiculo_id IS NOT NULL AND momento <= extraido_em
QUALIFY row_number() OVER (
    PARTITION BY veiculo_id ORDER BY momento DESC, evento DESC, extraido_em DESC, empresa_id DESC, locacao_id DESC
) = 1
