WITH {orders_base}
SELECT * FROM wide_cells WHERE tbl <> 'state'
UNION ALL
SELECT 'state', create_date, 'cf', 'amt_' || province_id, CAST(1800000000000 AS BIGINT), CAST(sum_amt AS VARCHAR) FROM rec_totals
UNION ALL
SELECT 'state', create_date, 'cf', 'num_' || province_id, CAST(1800000000000 AS BIGINT), CAST(order_num AS VARCHAR) FROM rec_totals
