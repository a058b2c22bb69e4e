WITH {cells_base}
SELECT s.scan_id, c.tbl, c.row_key, c.family, c.qualifier, c.version, c.value
FROM scan_requests s JOIN cur c ON c.tbl = s.tbl AND (
     (s.kind = 'get' AND c.row_key = s.start_key)
  OR (s.kind = 'prefix' AND starts_with(c.row_key, s.start_key))
  OR (s.kind = 'columns' AND starts_with(c.row_key, s.start_key)
      AND (coalesce(len(s.qualifiers), 0) = 0 OR (c.family = s.family AND list_contains(s.qualifiers, c.qualifier))))
  OR (s.kind = 'range' AND (s.start_key = '' OR c.row_key >= s.start_key)
      AND (s.stop_key IS NULL OR s.stop_key = '' OR c.row_key < s.stop_key)))
