-- The row of the customer dimension that facts refer to.
SELECT cliente_id_oltp AS cliente_id, tipo_pessoa, cidade_cliente FROM ({dim_customer})
QUALIFY tipo_pessoa = min(tipo_pessoa) OVER (PARTITION BY cliente_id_oltp)
