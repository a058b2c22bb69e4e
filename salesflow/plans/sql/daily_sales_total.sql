WITH {orders_base}
SELECT create_date, CAST(sum(order_amt) AS DECIMAL(28,2)) AS sum_amt, count(*) AS order_num,
       count(DISTINCT province_id) AS n_provinces
FROM orders GROUP BY create_date
