WITH totals AS (
    SELECT tabela, antes, depois FROM ({load_dimensions})
    UNION ALL SELECT tabela, ignoradas, ignoradas + inseridas FROM ({load_facts}) WHERE carga = 2
)
SELECT tabela, if(tabela = 'fato_reserva', antes, depois) AS linhas_na_parada, depois AS linhas, depois AS chaves,
       0::BIGINT AS chaves_alteradas
FROM totals
