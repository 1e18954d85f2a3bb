SELECT locacao_id, motorista_id, cnh_validade, cnh_validade < retirada_real::DATE AS vencida_na_retirada
FROM ({current_rentals}) JOIN motoristas m USING (motorista_id)
WHERE m.extraido_em <= retirada_real
QUALIFY row_number() OVER (PARTITION BY locacao_id ORDER BY m.extraido_em DESC, m.empresa_id DESC) = 1
    AND cnh_validade < devolucao_prevista::DATE
