WITH {orders_base},
amt AS (
  SELECT *, trim(tok[2], ' ') AS t FROM del_tok
),
num AS (
  SELECT *, regexp_replace(t, '[dDfF]$', '') AS body FROM amt
)
SELECT batch_id, attempt, kafka_partition, kafka_offset, tok[1] AS order_id,
       CASE WHEN regexp_replace(body, '^[+-]', '') = 'NaN' THEN CAST('NaN' AS DOUBLE)
            WHEN body IN ('Infinity', '+Infinity') THEN CAST('Infinity' AS DOUBLE)
            WHEN body = '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
            ELSE TRY_CAST(body AS DOUBLE) END AS order_amt,
       tok[3] AS create_date, tok[4] AS province_id
FROM num
WHERE value IS NOT NULL AND len(tok) >= 4
  AND regexp_matches(t, '^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)$')
