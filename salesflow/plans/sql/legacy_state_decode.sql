WITH {cells_base},
decoded AS (
  SELECT *, TRY_CAST(value AS JSON) AS j FROM cur
  WHERE tbl = 'state' AND family = 'cf' AND regexp_matches(qualifier, '^(amt|num)_.+')
),
typed AS (
  SELECT *, json_type(j, '$.txid') IN ('BIGINT', 'UBIGINT')
            AND json_type(j, '$.val') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS ok FROM decoded
)
SELECT row_key AS create_date, substr(qualifier, 1, 3) AS metric, substr(qualifier, 5) AS province_id, version,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.txid') AS BIGINT) END AS txid,
       CASE WHEN ok THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.val') AS DECIMAL(38,10)) AS DECIMAL(28,2)) END AS val
FROM typed
