WITH {cells_base},
latest AS (
  SELECT tbl, row_key, family, qualifier, version, arg_max(value, edit_id) AS value FROM put_w GROUP BY ALL
)
SELECT * FROM wide_cells w WHERE NOT EXISTS (
  SELECT 1 FROM latest l WHERE l.tbl = w.tbl AND l.row_key = w.row_key AND l.family = w.family
    AND l.qualifier = w.qualifier AND l.version = w.version)
UNION ALL SELECT * FROM latest
