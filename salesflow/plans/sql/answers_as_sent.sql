WITH {orders_base}, {requests_base}, {applied_base},
ans AS (
  SELECT k.request_id, k.pos, k.create_date, k.qualifier,
         CAST(sum(a.sum_amt) FILTER (WHERE a.applied_at <= r.sent_ts) AS DECIMAL(28,2)) AS sent_amt,
         CAST(sum(a.sum_amt) AS DECIMAL(28,2)) AS final_amt
  FROM keys k JOIN lookup_requests r ON r.request_id = k.request_id
  LEFT JOIN applied a ON a.create_date = k.create_date AND k.qualifier = 'amt_' || a.province_id
  WHERE k.func = 'getOrderAmt' GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id
      ORDER BY sent_amt DESC NULLS LAST, create_date COLLATE "binary", qualifier COLLATE "binary", pos) AS INTEGER) AS rank
  FROM ans
)
SELECT request_id, rank, pos, create_date, qualifier, sent_amt, final_amt FROM ranked WHERE rank <= 5
