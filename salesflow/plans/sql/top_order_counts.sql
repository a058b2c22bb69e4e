WITH {orders_base}, {requests_base},
ans AS (
  SELECT k.request_id, k.pos, k.create_date, k.qualifier, t.order_num
  FROM keys k LEFT JOIN skip_totals t
    ON k.create_date = t.create_date AND k.qualifier = 'num_' || t.province_id
  WHERE k.func = 'getOrderNum'
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id
      ORDER BY order_num DESC NULLS LAST, create_date COLLATE "binary", qualifier COLLATE "binary", pos) AS INTEGER) AS rank
  FROM ans
)
SELECT request_id, rank, pos, create_date, qualifier, order_num FROM ranked WHERE rank <= 5
