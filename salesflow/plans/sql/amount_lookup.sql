WITH {orders_base}, {requests_base}
SELECT k.request_id, k.pos, k.create_date, k.qualifier, t.sum_amt
FROM keys k LEFT JOIN rec_totals t
  ON k.create_date = t.create_date AND k.qualifier = 'amt_' || t.province_id
