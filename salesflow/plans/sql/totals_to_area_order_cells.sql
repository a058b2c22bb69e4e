WITH {orders_base}
SELECT 'area_order' AS tbl, create_date || '_' || province_id AS row_key, 'cf' AS family, 'order_amt' AS qualifier,
       CAST(1800000000000 AS BIGINT) AS version, CAST(sum_amt AS VARCHAR) AS value FROM rec_totals
