-- The rows of the relation `rentals` that qualify as moves, given the dimensions.
SELECT locacao_id AS locacao_id_oltp, devolucao_real::DATE AS data_devolucao, veiculo_id,
       patio_retirada_id AS patio_origem_id, patio_devolucao_id AS patio_destino_id, extraido_em, empresa_id
FROM rentals
WHERE year(devolucao_real) BETWEEN 2020 AND 2025 AND veiculo_id IN (SELECT veiculo_id_oltp FROM vehicles)
  AND patio_retirada_id IN (SELECT patio_id_oltp FROM yards) AND patio_devolucao_id IN (SELECT patio_id_oltp FROM yards)
