WITH {orders_base}
SELECT create_date, province_id, CAST(sum(sum_amt) AS DECIMAL(28,2)) AS sum_amt,
       CAST(sum(order_num) AS BIGINT) AS order_num
FROM deltas GROUP BY ALL
