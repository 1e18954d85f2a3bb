WITH customers AS ({dim_customer})
FROM ({driver_rows})
