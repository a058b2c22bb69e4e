WITH {orders_base}
SELECT * FROM deltas
