WITH {orders_base}, {requests_base}
SELECT k.request_id, k.pos, k.create_date, k.qualifier, t.order_num
FROM keys k LEFT JOIN skip_totals t
  ON k.create_date = t.create_date AND k.qualifier = 'num_' || t.province_id
WHERE k.func = 'getOrderNum'
