WITH {orders_base},
new_cells AS (
  SELECT 'state' AS tbl, create_date AS row_key, 'cf' AS family, 'amt_' || province_id AS qualifier,
         CAST(1800000000000 AS BIGINT) AS version, CAST(sum_amt AS VARCHAR) AS value FROM rec_totals
  UNION ALL
  SELECT 'state', create_date, 'cf', 'num_' || province_id, CAST(1800000000000 AS BIGINT), CAST(order_num AS VARCHAR)
  FROM rec_totals
),
merged AS (
  SELECT * FROM wide_cells w WHERE NOT EXISTS (
    SELECT 1 FROM new_cells n WHERE n.tbl = w.tbl AND n.row_key = w.row_key AND n.family = w.family
      AND n.qualifier = w.qualifier AND n.version = w.version)
  UNION ALL SELECT * FROM new_cells
)
SELECT tbl, row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY tbl, row_key, family, qualifier ORDER BY version DESC) AS rn FROM merged)
WHERE rn <= 10
