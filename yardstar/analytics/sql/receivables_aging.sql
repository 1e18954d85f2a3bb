SELECT empresa_id, cliente_id, count(*) AS cobrancas,
       sum(if(age <= 0, valor, 0))::DECIMAL(20, 2) AS a_vencer,
       sum(if(age > 0 AND age <= 30, valor, 0))::DECIMAL(20, 2) AS ate_30,
       sum(if(age > 30 AND age <= 90, valor, 0))::DECIMAL(20, 2) AS ate_90,
       sum(if(age > 90, valor, 0))::DECIMAL(20, 2) AS acima_90
FROM (SELECT *, DATE '2025-10-01' - vencimento AS age FROM ({current_charges}))
LEFT JOIN (SELECT locacao_id, cliente_id FROM ({current_rentals})) USING (locacao_id)
WHERE status_pago IN ('Pendente', 'Atrasado') AND valor IS NOT NULL AND age IS NOT NULL
GROUP BY ALL
