-- Common table expressions: the dimensions after a first load.
customers AS ({dim_customer}), drivers AS ({dim_driver}), yards AS ({dim_yard}), vehicles AS ({dim_vehicle})
