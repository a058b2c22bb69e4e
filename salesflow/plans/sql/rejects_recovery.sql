WITH {orders_base},
bad AS (
  SELECT tok, trim(translate(trim(tok[2], ' '), '０１２３４５６７８９', '0123456789'), ' ') AS t
  FROM rec_tok JOIN rec_p USING (kafka_partition, kafka_offset)
  WHERE rec_p.value IS NOT NULL AND len(tok) >= 4 AND NOT rec_p.ok
),
unlettered AS (SELECT tok, regexp_replace(t, '[dDfF]$', '') AS t FROM bad),
mended AS (
  SELECT tok[3] AS create_date, tok[4] AS province_id,
         trim(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+,[0-9]{1,2}') THEN replace(t, ',', '.') ELSE t END, ' ') AS t
  FROM unlettered
),
added AS (
  SELECT create_date, province_id, CAST(sum(TRY_CAST(t AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS add_amt, count(*) AS add_num
  FROM mended
  WHERE regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(t AS DECIMAL(18,2)) IS NOT NULL
  GROUP BY ALL
)
SELECT a.create_date, a.province_id, t.sum_amt AS old_amt, a.add_amt, a.add_num,
       CAST(coalesce(t.sum_amt, 0) + a.add_amt AS DECIMAL(28,2)) AS new_amt
FROM added a LEFT JOIN rec_totals t ON t.create_date = a.create_date AND t.province_id = a.province_id
