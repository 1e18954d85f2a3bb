WITH records AS ({accepted_records}), names AS (
    SELECT campos['acessorio_id']::BIGINT AS acessorio_id, campos['nome_acessorio'] AS nome
    FROM records WHERE tabela = 'acessorios'
    QUALIFY row_number() OVER (PARTITION BY acessorio_id ORDER BY extraido_em DESC, remessa_id DESC) = 1
), pairs AS (
    SELECT DISTINCT campos['veiculo_id']::BIGINT AS veiculo_id, campos['acessorio_id']::BIGINT AS acessorio_id
    FROM records
    WHERE tabela = 'veiculos_acessorios' AND campos['veiculo_id'] IS NOT NULL AND campos['acessorio_id'] IS NOT NULL
)
SELECT veiculo_id, count(*) AS quantidade, count(*) - count(nome) AS sem_nome,
       list_sort(list_distinct(list(nome))) AS acessorios
FROM pairs LEFT JOIN names USING (acessorio_id)
GROUP BY ALL
