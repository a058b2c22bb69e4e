-- Shared CTEs: distinct deliveries and records of order_msgs, each parsed.
del AS (
  SELECT DISTINCT batch_id, attempt, kafka_partition, kafka_offset, arrival_ts, msg_key, value
  FROM order_msgs
),
rec AS (
  SELECT kafka_partition, kafka_offset, min(arrival_ts) AS arrival_ts, any_value(value) AS value
  FROM order_msgs GROUP BY kafka_partition, kafka_offset
),
del_tok AS (
  SELECT *, regexp_extract_all(regexp_replace(value, '[\r\n]', '', 'g'), '[^\t]+') AS tok FROM del
),
rec_tok AS (
  SELECT *, regexp_extract_all(regexp_replace(value, '[\r\n]', '', 'g'), '[^\t]+') AS tok FROM rec
),
del_p AS (
  SELECT batch_id, attempt, kafka_partition, kafka_offset, arrival_ts, value,
         tok[1] AS order_id,
         CASE WHEN regexp_matches(trim(tok[2], ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(tok[2], ' ') AS DECIMAL(18,2)) END AS order_amt,
         tok[3] AS create_date, tok[4] AS province_id,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN len(tok) < 4 THEN 'too_few_fields'
              WHEN NOT regexp_matches(trim(tok[2], ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                   OR TRY_CAST(trim(tok[2], ' ') AS DECIMAL(18,2)) IS NULL THEN 'bad_amount'
         END AS reason
  FROM del_tok
),
rec_p AS (
  SELECT kafka_partition, kafka_offset, arrival_ts, value,
         tok[1] AS order_id,
         CASE WHEN regexp_matches(trim(tok[2], ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(tok[2], ' ') AS DECIMAL(18,2)) END AS order_amt,
         tok[3] AS create_date, tok[4] AS province_id,
         value IS NOT NULL AND len(tok) >= 4
           AND regexp_matches(trim(tok[2], ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
           AND TRY_CAST(trim(tok[2], ' ') AS DECIMAL(18,2)) IS NOT NULL AS ok
  FROM rec_tok
),
orders AS (SELECT * FROM rec_p WHERE ok),
deltas AS (
  SELECT batch_id, attempt, create_date, province_id,
         CAST(sum(order_amt) AS DECIMAL(28,2)) AS sum_amt, count(*) AS order_num
  FROM del_p WHERE reason IS NULL GROUP BY ALL
),
skip_totals AS (
  SELECT create_date, province_id, CAST(sum(sum_amt) AS DECIMAL(28,2)) AS sum_amt,
         CAST(sum(order_num) AS BIGINT) AS order_num
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, create_date, province_id ORDER BY attempt) AS rn
        FROM deltas) WHERE rn = 1 GROUP BY ALL
),
rec_totals AS (
  SELECT create_date, province_id, CAST(sum(order_amt) AS DECIMAL(28,2)) AS sum_amt, count(*) AS order_num
  FROM orders GROUP BY ALL
)
