WITH per_cell AS (SELECT tbl, family, row_key, qualifier, count(*) AS k FROM wide_cells GROUP BY ALL)
SELECT tbl, family, count(*) AS n_cells, CAST(sum(k) AS BIGINT) AS n_versions,
       CAST(sum(CASE WHEN k > 10 THEN 1 ELSE 0 END) AS BIGINT) AS n_over,
       CAST(sum(greatest(k - 10, 0)) AS BIGINT) AS n_dropped
FROM per_cell GROUP BY tbl, family
