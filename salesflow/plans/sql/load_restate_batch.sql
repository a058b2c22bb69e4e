WITH {orders_base},
last AS (SELECT batch_id, max(attempt) AS attempt FROM deltas GROUP BY batch_id)
SELECT create_date, province_id, CAST(sum(sum_amt) AS DECIMAL(28,2)) AS sum_amt,
       CAST(sum(order_num) AS BIGINT) AS order_num
FROM deltas JOIN last USING (batch_id, attempt)
GROUP BY ALL HAVING sum(order_num) > 0
