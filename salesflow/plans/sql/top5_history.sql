WITH {orders_base}, {applied_base},
steps AS (SELECT DISTINCT create_date, batch_id FROM applied),
after_batch AS (
  SELECT s.create_date, s.batch_id, a.province_id, CAST(sum(a.sum_amt) AS DECIMAL(28,2)) AS sum_amt
  FROM steps s JOIN applied a ON a.create_date = s.create_date AND a.batch_id <= s.batch_id GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY create_date, batch_id
      ORDER BY sum_amt DESC, province_id COLLATE "binary") AS INTEGER) AS rank FROM after_batch
),
lists AS (SELECT create_date, batch_id, list(province_id ORDER BY rank) AS l FROM ranked WHERE rank <= 5 GROUP BY ALL),
changed AS (SELECT *, lag(l) OVER (PARTITION BY create_date ORDER BY batch_id) AS earlier FROM lists)
SELECT r.create_date, r.batch_id, r.rank, r.province_id, r.sum_amt
FROM ranked r JOIN changed c ON c.create_date = r.create_date AND c.batch_id = r.batch_id
WHERE r.rank <= 5 AND c.l IS DISTINCT FROM c.earlier
