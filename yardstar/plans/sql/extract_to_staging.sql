SELECT tabela, empresa_id, count(*) AS linhas, count(remessa_id) AS linhas_remessa, count(DISTINCT id) AS ids
FROM (
    SELECT tabela, empresa_id, id, NULL AS remessa_id FROM ({extracted_ids})
    UNION ALL
    SELECT tabela, empresa_id,
           campos[CASE tabela WHEN 'clientes' THEN 'cliente_id' WHEN 'reservas' THEN 'reserva_id'
                              WHEN 'locacoes' THEN 'locacao_id' WHEN 'acessorios' THEN 'acessorio_id'
                              ELSE 'veiculo_id' END]::BIGINT,
           remessa_id
    FROM ({accepted_records})
)
GROUP BY ALL
