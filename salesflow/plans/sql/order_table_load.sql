WITH {orders_base}, {orders_table_base} SELECT * FROM order_table
