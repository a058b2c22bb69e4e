SELECT tbl, row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY tbl, row_key, family, qualifier ORDER BY version DESC) AS rn
  FROM wide_cells) WHERE rn <= 10
