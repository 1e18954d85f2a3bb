-- The moves that a load accepts, given the dimensions.
WITH rentals AS ({current_rentals})
SELECT * EXCLUDE (extraido_em, empresa_id), 1 AS quantidade_movimentos FROM ({reported_moves})
