-- Shared CTE: accepted records with the day their text names and a uniform province code.
order_table AS (
  SELECT kafka_partition, kafka_offset, arrival_ts, order_id, order_amt,
         CASE WHEN regexp_matches(create_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( |$)')
                   AND create_date NOT LIKE '0000%'
              THEN TRY_CAST(replace(substr(create_date, 1, 10), '/', '-') AS DATE) END AS order_day,
         CASE WHEN regexp_full_match(province_id, '0+') THEN '0' ELSE ltrim(province_id, '0') END AS province
  FROM orders
)
