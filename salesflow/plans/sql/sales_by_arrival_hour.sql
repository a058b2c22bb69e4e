WITH {orders_base}
SELECT date_trunc('hour', arrival_ts) AS arrival_hour, province_id,
       CAST(sum(order_amt) AS DECIMAL(28,2)) AS sum_amt, count(*) AS order_num
FROM orders GROUP BY ALL
