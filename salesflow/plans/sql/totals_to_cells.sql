WITH {orders_base}
SELECT 'state' AS tbl, create_date AS row_key, 'cf' AS family, 'amt_' || province_id AS qualifier,
       CAST(1800000000000 AS BIGINT) AS version, CAST(sum_amt AS VARCHAR) AS value FROM rec_totals
UNION ALL
SELECT 'state', create_date, 'cf', 'num_' || province_id, CAST(1800000000000 AS BIGINT), CAST(order_num AS VARCHAR)
FROM rec_totals
