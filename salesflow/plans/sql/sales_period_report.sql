WITH {orders_base}, {orders_table_base},
lines AS (
  SELECT p AS period, CAST(date_trunc(p, order_day) AS DATE) AS period_start, province, order_amt
  FROM order_table, (VALUES ('week'), ('month')) v(p) WHERE order_day IS NOT NULL
),
provinces AS (
  SELECT period, period_start, province, CAST(sum(order_amt) AS DECIMAL(28,2)) AS sum_amt, count(*) AS order_num
  FROM lines GROUP BY ALL
),
report AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY period, period_start ORDER BY sum_amt DESC, province COLLATE "binary") AS INTEGER) AS rank
  FROM provinces
  UNION ALL
  SELECT period, period_start, NULL, CAST(sum(order_amt) AS DECIMAL(28,2)), count(*), NULL FROM lines GROUP BY ALL
)
SELECT r.*, b.sum_amt AS prev_amt, b.rank AS prev_rank,
       CASE WHEN b.sum_amt > 0 THEN CAST(r.sum_amt - b.sum_amt AS DOUBLE) / CAST(b.sum_amt AS DOUBLE) END AS change
FROM report r LEFT JOIN report b
  ON b.period = r.period AND b.province IS NOT DISTINCT FROM r.province
 AND b.period_start = CASE r.period WHEN 'week' THEN r.period_start - INTERVAL 7 DAY ELSE r.period_start - INTERVAL 1 MONTH END
