WITH {orders_base},
contrib AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, create_date, province_id ORDER BY attempt DESC) AS rn
                 FROM deltas) WHERE rn = 1
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY create_date, province_id ORDER BY batch_id DESC) AS k,
         count(*) OVER (PARTITION BY create_date, province_id) AS m
  FROM contrib
)
SELECT create_date, province_id, CAST(sum(sum_amt) AS DECIMAL(28,2)) AS sum_amt,
       CAST(sum(order_num) AS BIGINT) AS order_num,
       CASE WHEN max(m) > 1 THEN CAST(sum(sum_amt) FILTER (WHERE k > 1) AS DECIMAL(28,2)) END AS prev_sum_amt,
       CASE WHEN max(m) > 1 THEN CAST(sum(order_num) FILTER (WHERE k > 1) AS BIGINT) END AS prev_order_num,
       max(batch_id) AS txid
FROM ordered GROUP BY ALL
