WITH {requests_base}, {cells_base},
cells AS (
  SELECT row_key, qualifier, TRY_CAST(value AS JSON) AS j FROM cur WHERE tbl = 'state' AND family = 'cf'
),
answers AS (
  SELECT k.request_id, k.pos, k.func, k.create_date, k.qualifier,
         CASE WHEN json_type(j, '$.txid') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.val') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.val') AS DECIMAL(38,10)) AS DECIMAL(28,2)) END AS val
  FROM keys k LEFT JOIN cells c ON c.row_key = k.create_date AND c.qualifier = k.qualifier
  WHERE k.func IN ('getOrderAmt', 'getOrderNum')
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id
      ORDER BY val DESC NULLS LAST, create_date COLLATE "binary", qualifier COLLATE "binary", pos) AS INTEGER) AS n
  FROM answers
)
SELECT request_id, pos, func, create_date, qualifier, CASE WHEN func = 'getOrderAmt' THEN n END AS rank, val
FROM ranked WHERE func = 'getOrderNum' OR n <= 5
