-- The newest row of each reservation.
SELECT * FROM reservas
QUALIFY row_number() OVER (PARTITION BY reserva_id ORDER BY extraido_em DESC, empresa_id DESC) = 1
