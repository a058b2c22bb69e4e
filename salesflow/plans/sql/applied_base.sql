-- Shared CTE: what each batch adds to each key, and when its last record had landed.
applied AS (
  SELECT d.batch_id, d.create_date, d.province_id, d.sum_amt, t.applied_at
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, create_date, province_id ORDER BY attempt) AS rn
        FROM deltas) d
  JOIN (SELECT batch_id, attempt, max(arrival_ts) AS applied_at FROM order_msgs GROUP BY ALL) t
    ON d.batch_id = t.batch_id AND d.attempt = t.attempt
  WHERE d.rn = 1
)
