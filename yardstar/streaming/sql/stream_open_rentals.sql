SELECT locacao_id, empresa_id, veiculo_id, devolucao_prevista,
       (round(date_diff('microsecond', TIMESTAMP '2025-10-01', devolucao_prevista) / 864e6) / 100)::DECIMAL(10, 2)
           AS dias_restantes,
       devolucao_prevista < TIMESTAMP '2025-10-01' AS atrasada
FROM ({current_rentals})
WHERE devolucao_real IS NULL
