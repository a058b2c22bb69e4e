WITH {orders_base}, {requests_base}, {applied_base},
lags AS (
  SELECT r.request_id, r.client, epoch_us(r.sent_ts) - epoch_us(max(a.applied_at)) AS lag
  FROM lookup_requests r LEFT JOIN keys k ON k.request_id = r.request_id
  LEFT JOIN applied a ON a.create_date = k.create_date AND a.applied_at <= r.sent_ts
    AND k.qualifier = CASE r.func WHEN 'getOrderAmt' THEN 'amt_' ELSE 'num_' END || a.province_id
  WHERE r.func IN ('getOrderAmt', 'getOrderNum') GROUP BY r.request_id, r.client, r.sent_ts
)
SELECT client, count(*) AS n_requests, count(*) - count(lag) AS n_without, avg(lag) / 1e6 AS avg_lag_s,
       quantile_disc(lag, 0.5) / 1e6 AS median_lag_s, max(lag) / 1e6 AS max_lag_s
FROM lags GROUP BY client
