WITH {orders_base}, {orders_table_base},
steps AS (
  SELECT order_day, arrival_ts, sum(sum(order_amt)) OVER (PARTITION BY order_day ORDER BY arrival_ts) AS so_far,
         sum(sum(order_amt)) OVER (PARTITION BY order_day) AS final_amt, sum(count(*)) OVER (PARTITION BY order_day) AS n
  FROM order_table WHERE order_day IS NOT NULL GROUP BY order_day, arrival_ts
),
off AS (
  SELECT *, max(CASE WHEN abs(so_far - final_amt) * 100 > abs(final_amt) THEN arrival_ts END) OVER (PARTITION BY order_day) AS last_off
  FROM steps
)
SELECT order_day, CAST(any_value(final_amt) AS DECIMAL(28,2)) AS final_amt, CAST(any_value(n) AS BIGINT) AS order_num,
       min(arrival_ts) AS settled_ts,
       (epoch_us(min(arrival_ts)) - epoch_us(CAST(order_day + INTERVAL 1 DAY AS TIMESTAMP))) / 3.6e9 AS settled_h
FROM off WHERE last_off IS NULL OR arrival_ts > last_off GROUP BY order_day
