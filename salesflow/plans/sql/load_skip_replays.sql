WITH {orders_base}
SELECT * FROM skip_totals
