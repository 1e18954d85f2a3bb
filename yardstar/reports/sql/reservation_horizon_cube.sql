SELECT grouping(grupo_veiculo, patio_retirada_id, cidade_cliente, semanas_ate_retirada, semanas_duracao)::INT AS nivel,
       *, count(*) AS reservas
FROM (
    SELECT grupo_veiculo, patio_retirada_id, cidade_cliente,
           floor(dias_ate_retirada_prevista / 7)::INT AS semanas_ate_retirada,
           floor(duracao_em_dias_prevista / 7)::INT AS semanas_duracao
    FROM ({fact_reservation}) JOIN ({one_row_per_customer}) USING (cliente_id)
    WHERE situacao_reserva_oltp = 'Ativa' AND dias_ate_retirada_prevista >= 0
)
GROUP BY CUBE (grupo_veiculo, patio_retirada_id, cidade_cliente, semanas_ate_retirada, semanas_duracao)
HAVING count(*) > 0
