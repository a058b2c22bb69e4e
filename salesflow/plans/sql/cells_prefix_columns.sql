WITH {cells_base}
SELECT s.scan_id, c.tbl, c.row_key, c.family, c.qualifier, c.version, c.value
FROM scan_requests s JOIN cur c ON s.kind = 'columns' AND c.tbl = s.tbl AND starts_with(c.row_key, s.start_key)
WHERE coalesce(len(s.qualifiers), 0) = 0 OR (c.family = s.family AND list_contains(s.qualifiers, c.qualifier))
