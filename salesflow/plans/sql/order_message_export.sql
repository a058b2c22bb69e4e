WITH {orders_base}
SELECT order_id AS msg_key,
       order_id || chr(9) || CAST(order_amt AS VARCHAR) || chr(9) || create_date || chr(9) || province_id AS value
FROM orders
