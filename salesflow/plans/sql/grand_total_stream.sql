WITH {orders_base}
SELECT CAST(sum(sum_amt) AS DECIMAL(28,2)) AS sum_amt, CAST(coalesce(sum(order_num), 0) AS BIGINT) AS order_num
FROM skip_totals
