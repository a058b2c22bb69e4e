WITH {orders_base},
req AS (SELECT CAST(i AS INTEGER) AS pos, 'amt_' || i AS qualifier FROM range(1, 10) r(i)),
ans AS (
  SELECT q.pos, q.qualifier, t.sum_amt FROM req q
  LEFT JOIN skip_totals t ON t.create_date = '2026-03-16' AND q.qualifier = 'amt_' || t.province_id
)
SELECT rank, qualifier, sum_amt FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY sum_amt DESC NULLS LAST, qualifier COLLATE "binary", pos) AS INTEGER) AS rank FROM ans)
WHERE rank <= 5
