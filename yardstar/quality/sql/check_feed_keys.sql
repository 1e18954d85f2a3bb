WITH keys AS (
    SELECT tabela, remessa_id,
           CASE tabela WHEN 'clientes' THEN [campos['cliente_id']] WHEN 'reservas' THEN [campos['reserva_id']]
                       WHEN 'locacoes' THEN [campos['locacao_id']] WHEN 'acessorios' THEN [campos['acessorio_id']]
                       ELSE [campos['veiculo_id'], campos['acessorio_id']] END::BIGINT[] AS parts
    FROM ({accepted_records})
)
SELECT tabela, array_to_string([coalesce(part::VARCHAR, 'null') FOR part IN parts], '/') AS chave,
       if(list_count(parts) < len(parts), 'nula', 'repetida') AS regra, count(*) AS registros,
       min(remessa_id) AS primeira_remessa_id
FROM keys
GROUP BY tabela, parts
HAVING regra = 'nula' OR registros > 1
