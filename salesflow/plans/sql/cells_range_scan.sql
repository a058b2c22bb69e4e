WITH {cells_base}
SELECT s.scan_id, c.tbl, c.row_key, c.family, c.qualifier, c.version, c.value
FROM scan_requests s JOIN cur c ON s.kind = 'range' AND c.tbl = s.tbl
  AND (s.start_key = '' OR c.row_key >= s.start_key)
  AND (s.stop_key IS NULL OR s.stop_key = '' OR c.row_key < s.stop_key)
