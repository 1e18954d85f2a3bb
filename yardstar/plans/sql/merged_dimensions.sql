-- Common table expressions: the dimensions after the second of two loads.
customers AS ({upsert_dim_customer}), drivers AS ({upsert_dim_driver}),
yards AS ({upsert_dim_yard}), vehicles AS ({upsert_dim_vehicle})
