WITH dels AS (SELECT * FROM cell_edits WHERE op = 'delete')
SELECT * FROM wide_cells w
WHERE NOT EXISTS (SELECT 1 FROM dels d WHERE d.tbl = w.tbl AND d.row_key = w.row_key AND len(d.qualifiers) = 0)
  AND NOT EXISTS (SELECT 1 FROM dels d WHERE d.tbl = w.tbl AND d.row_key = w.row_key AND d.family = w.family
                  AND list_contains(d.qualifiers, w.qualifier))
