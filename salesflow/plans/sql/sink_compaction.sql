WITH {orders_base},
applied AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, create_date, province_id ORDER BY attempt) AS rn
                 FROM deltas) WHERE rn = 1
),
sink AS (
  SELECT batch_id, create_date, province_id,
         CAST(sum(sum_amt) OVER w AS DECIMAL(28,2)) AS sum_amt, CAST(sum(order_num) OVER w AS BIGINT) AS order_num
  FROM applied
  WINDOW w AS (PARTITION BY create_date, province_id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
aged AS (SELECT *, dense_rank() OVER (ORDER BY batch_id DESC) > 10 AS is_old FROM sink)
SELECT batch_id, create_date, province_id, sum_amt, order_num, is_old AS in_snapshot FROM aged
QUALIFY NOT is_old OR row_number() OVER (PARTITION BY is_old, create_date, province_id ORDER BY batch_id DESC) = 1
