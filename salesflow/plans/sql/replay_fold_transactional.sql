WITH {orders_base},
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, create_date, province_id ORDER BY attempt) AS rn
                 FROM deltas) WHERE rn = 1
)
SELECT create_date, province_id, CAST(sum(sum_amt) AS DECIMAL(28,2)) AS sum_amt,
       CAST(sum(order_num) AS BIGINT) AS order_num, max(batch_id) AS txid
FROM firsts GROUP BY ALL
