WITH {cells_base}
SELECT s.scan_id, c.tbl, c.row_key, c.family, c.qualifier, c.version, c.value
FROM scan_requests s JOIN cur c ON s.kind = 'get' AND c.tbl = s.tbl AND c.row_key = s.start_key
