WITH {cells_base},
versions AS (
  SELECT -1 AS edit_id, * FROM wide_cells
  UNION ALL SELECT * FROM put_w
  UNION ALL SELECT * FROM map_w
),
dels AS (SELECT * FROM cell_edits WHERE op = 'delete'),
alive AS (
  SELECT v.* FROM versions v
  WHERE NOT EXISTS (SELECT 1 FROM dels d WHERE d.edit_id > v.edit_id AND d.tbl = v.tbl AND d.row_key = v.row_key
                    AND (len(d.qualifiers) = 0 OR (d.family = v.family AND list_contains(d.qualifiers, v.qualifier))))
),
latest AS (
  SELECT tbl, row_key, family, qualifier, version, arg_max(value, edit_id) AS value FROM alive GROUP BY ALL
)
SELECT tbl, row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY tbl, row_key, family, qualifier ORDER BY version DESC) AS rn FROM latest)
WHERE rn <= 10
