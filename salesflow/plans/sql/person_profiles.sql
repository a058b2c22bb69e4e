WITH {cells_base}
SELECT row_key,
  max(value) FILTER (WHERE family = 'base_info' AND qualifier = 'name') AS name,
  CASE WHEN regexp_full_match(trim(max(value) FILTER (WHERE family = 'base_info' AND qualifier = 'age'), ' '), '[0-9]{1,3}')
       THEN TRY_CAST(trim(max(value) FILTER (WHERE family = 'base_info' AND qualifier = 'age'), ' ') AS INTEGER) END AS age,
  max(value) FILTER (WHERE family = 'base_info' AND qualifier = 'city') AS city,
  max(value) FILTER (WHERE family = 'base_info' AND qualifier = 'phone') AS phone,
  max(value) FILTER (WHERE family = 'base_info' AND qualifier = 'email') AS email,
  max(value) FILTER (WHERE family = 'extra' AND qualifier = 'note') AS note,
  max(value) FILTER (WHERE family = 'extra' AND qualifier = 'tags') AS tags,
  count(*) FILTER (WHERE NOT (family = 'base_info' AND qualifier IN ('name', 'age', 'city', 'phone', 'email')
                              OR family = 'extra' AND qualifier IN ('note', 'tags'))) AS n_other,
  max(version) AS last_version
FROM cur WHERE tbl = 'person_info' GROUP BY row_key
