-- The rentals that a load accepts, given the dimensions and the relation `run`.
SELECT locacao_id AS locacao_id_oltp, reserva_id AS reserva_id_oltp, retirada_real::DATE AS data_retirada,
       devolucao_prevista::DATE AS data_devolucao_prevista,
       if(year(devolucao_real) BETWEEN 2020 AND 2025, devolucao_real::DATE, NULL) AS data_devolucao_real,
       cliente_id, motorista_id, veiculo_id, patio_retirada_id, yards.patio_id_oltp AS patio_devolucao_id,
       valor_previsto, valor_final,
       (round(date_diff('microsecond', retirada_real, devolucao_prevista) / 864e6) / 100)::DECIMAL(10, 2)
           AS duracao_em_dias_prevista,
       (round(date_diff('microsecond', retirada_real, devolucao_real) / 864e6) / 100)::DECIMAL(10, 2)
           AS duracao_em_dias_real,
       CASE WHEN devolucao_real IS NULL THEN
           (round(date_diff('microsecond', (FROM run), devolucao_prevista) / 864e6) / 100)::DECIMAL(10, 2)
       END AS dias_restantes_para_devolucao
FROM ({current_rentals}) r LEFT JOIN yards ON yards.patio_id_oltp = r.patio_devolucao_id
WHERE year(retirada_real) BETWEEN 2020 AND 2025 AND year(devolucao_prevista) BETWEEN 2020 AND 2025
  AND valor_previsto IS NOT NULL
  AND cliente_id IN (SELECT cliente_id_oltp FROM customers) AND motorista_id IN (SELECT motorista_id_oltp FROM drivers)
  AND veiculo_id IN (SELECT veiculo_id_oltp FROM vehicles) AND patio_retirada_id IN (SELECT patio_id_oltp FROM yards)
