WITH {orders_base}
SELECT CAST(CASE WHEN regexp_matches(create_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN CAST(arrival_ts AS DATE) - TRY_STRPTIME(create_date, '%Y-%m-%d')::DATE END AS INTEGER) AS lag_days,
       count(*) AS n_orders, CAST(sum(order_amt) AS DECIMAL(28,2)) AS sum_amt
FROM orders GROUP BY 1
