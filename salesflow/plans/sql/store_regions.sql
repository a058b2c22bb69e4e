WITH keys AS (SELECT tbl, row_key, count(*) AS n FROM wide_cells GROUP BY ALL),
placed AS (
  SELECT tbl, row_key, n, sum(n) OVER (PARTITION BY tbl ORDER BY row_key COLLATE "binary") - n AS b,
         sum(n) OVER (PARTITION BY tbl) AS t
  FROM keys
)
SELECT tbl, CAST((16 * b) // t AS INTEGER) AS region, min(row_key COLLATE "binary") AS first_key,
       max(row_key COLLATE "binary") AS last_key, count(*) AS n_keys, CAST(sum(n) AS BIGINT) AS n_versions
FROM placed GROUP BY ALL
