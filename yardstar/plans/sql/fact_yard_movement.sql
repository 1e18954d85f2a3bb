WITH {first_dimensions}
FROM ({movement_rows})
