-- Shared CTEs: current cells and the writes of the edit log.
cur AS (
  SELECT tbl, row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
  FROM wide_cells GROUP BY tbl, row_key, family, qualifier
),
fams(tbl, family) AS (VALUES ('state', 'cf'), ('area_order', 'cf'), ('person_info', 'base_info'), ('person_info', 'extra')),
ok_edits AS (SELECT e.* FROM cell_edits e JOIN fams f ON e.tbl = f.tbl AND e.family = f.family),
put_w AS (
  SELECT edit_id, tbl, row_key, family, qualifiers[1] AS qualifier, version, vals[1] AS value
  FROM ok_edits WHERE op = 'put' AND qualifiers[1] IS NOT NULL AND version IS NOT NULL AND vals[1] IS NOT NULL
),
map_w AS (
  SELECT edit_id, tbl, row_key, family, qualifiers[i] AS qualifier, version, vals[i] AS value
  FROM ok_edits, range(1, len(qualifiers) + 1) r(i)
  WHERE op = 'put_map' AND qualifiers[i] IS NOT NULL AND version IS NOT NULL AND vals[i] IS NOT NULL
)
