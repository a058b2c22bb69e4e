WITH {orders_base}
SELECT order_id, count(*) AS n_records, count(DISTINCT create_date) AS n_dates,
       CAST(sum(order_amt) AS DECIMAL(28,2)) AS sum_amt
FROM orders GROUP BY order_id HAVING count(*) >= 2
