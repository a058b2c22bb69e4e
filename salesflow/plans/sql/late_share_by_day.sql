WITH {orders_base},
lagged AS (
  SELECT *, CAST(arrival_ts AS DATE) - TRY_STRPTIME(create_date, '%Y-%m-%d')::DATE AS lag
  FROM orders WHERE regexp_matches(create_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
)
SELECT create_date,
       CAST(coalesce(sum(order_amt) FILTER (WHERE lag <= 0), 0) AS DECIMAL(28,2)) AS on_time_amt,
       count(*) FILTER (WHERE lag <= 0) AS on_time_num,
       CAST(coalesce(sum(order_amt) FILTER (WHERE lag > 0), 0) AS DECIMAL(28,2)) AS late_amt,
       count(*) FILTER (WHERE lag > 0) AS late_num
FROM lagged WHERE lag IS NOT NULL GROUP BY create_date
