WITH {orders_base}
SELECT CAST(sum(order_amt) AS DECIMAL(28,2)) AS sum_amt, count(*) AS order_num FROM orders
