-- The drivers that a load accepts, given the relation `customers`.
SELECT motorista_id AS motorista_id_oltp, cliente_id AS cliente_id_oltp, min(c.tipo_pessoa) AS tipo_pessoa,
       d.nome_completo AS nome_completo_motorista, cnh, cnh_categoria, cnh_validade
FROM ({current_drivers}) d
JOIN customers c ON (c.cliente_id_oltp, c.empresa_id) = (d.cliente_id, d.empresa_id)
WHERE d.nome_completo IS NOT NULL AND cnh IS NOT NULL AND cnh_categoria IS NOT NULL AND cnh_validade IS NOT NULL
GROUP BY ALL
