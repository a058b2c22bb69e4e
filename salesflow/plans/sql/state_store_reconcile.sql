WITH {orders_base}, {cells_base},
decoded AS (
  SELECT *, TRY_CAST(value AS JSON) AS j FROM cur
  WHERE tbl = 'state' AND family = 'cf' AND regexp_matches(qualifier, '^(amt|num)_.+')
),
typed AS (
  SELECT *, json_type(j, '$.txid') IN ('BIGINT', 'UBIGINT')
            AND json_type(j, '$.val') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS ok FROM decoded
),
stored AS (
  SELECT row_key AS create_date, substr(qualifier, 1, 3) AS metric, substr(qualifier, 5) AS province_id, version,
         CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.txid') AS BIGINT) END AS txid,
         CASE WHEN ok THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.val') AS DECIMAL(38,10)) AS DECIMAL(28,2)) END AS val
  FROM typed
),
expected AS (
  SELECT create_date, 'amt' AS metric, province_id, sum_amt AS val FROM rec_totals
  UNION ALL SELECT create_date, 'num', province_id, CAST(order_num AS DECIMAL(28,2)) FROM rec_totals
)
SELECT * FROM (
  SELECT coalesce(s.create_date, e.create_date) AS create_date, coalesce(s.metric, e.metric) AS metric,
         coalesce(s.province_id, e.province_id) AS province_id, s.val AS stored, e.val AS expected,
         CASE WHEN s.metric IS NULL THEN 'missing' WHEN s.val IS NULL THEN 'unreadable'
              WHEN e.metric IS NULL THEN 'orphan' WHEN s.val <> e.val THEN 'different' END AS status
  FROM stored s FULL JOIN expected e
    ON s.create_date = e.create_date AND s.metric = e.metric AND s.province_id = e.province_id
) WHERE status IS NOT NULL
