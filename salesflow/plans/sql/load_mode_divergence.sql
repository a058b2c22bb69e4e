WITH {orders_base},
last AS (SELECT batch_id, max(attempt) AS attempt FROM deltas GROUP BY batch_id),
restate AS (
  SELECT create_date, province_id, sum(sum_amt) AS amt, sum(order_num) AS num
  FROM deltas JOIN last USING (batch_id, attempt) GROUP BY ALL
),
additive AS (
  SELECT create_date, province_id, sum(sum_amt) AS amt, sum(order_num) AS num FROM deltas GROUP BY ALL
),
joined AS (
  SELECT a.create_date, a.province_id,
         s.sum_amt AS skip_amt, CAST(r.amt AS DECIMAL(28,2)) AS restate_amt, CAST(a.amt AS DECIMAL(28,2)) AS additive_amt,
         CAST(coalesce(s.order_num, 0) AS BIGINT) AS skip_num, CAST(coalesce(r.num, 0) AS BIGINT) AS restate_num,
         CAST(coalesce(a.num, 0) AS BIGINT) AS additive_num
  FROM additive a
  LEFT JOIN skip_totals s USING (create_date, province_id)
  LEFT JOIN restate r USING (create_date, province_id)
)
SELECT * FROM joined
WHERE skip_amt IS DISTINCT FROM restate_amt OR restate_amt IS DISTINCT FROM additive_amt
   OR skip_num <> restate_num OR restate_num <> additive_num
