SELECT prontuario_id, s.veiculo_id, custo_evento, locacao_id, motorista_id,
       (data_evento - devolucao_real::DATE)::INT AS dias_apos_devolucao
FROM ({current_service_records}) s
LEFT JOIN ({current_rentals}) r ON r.veiculo_id = s.veiculo_id AND retirada_real::DATE < data_evento
WHERE tipo_evento = 'Avaria'
QUALIFY row_number() OVER (PARTITION BY prontuario_id ORDER BY retirada_real DESC, locacao_id DESC) = 1
