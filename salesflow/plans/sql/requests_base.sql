-- Shared CTEs: request tokens and keys.
toks AS (
  SELECT request_id, func, CAST(p AS INTEGER) AS pos, t AS token
  FROM (SELECT request_id, func, regexp_extract_all(args, '[^ ]+') AS ts FROM lookup_requests),
       LATERAL (SELECT unnest(ts) AS t, generate_subscripts(ts, 1) AS p)
),
parts AS (
  SELECT *, regexp_extract_all(token, '[^:\\]+') AS pr FROM toks
),
keys AS (
  SELECT request_id, func, pos, pr[1] AS create_date, pr[2] AS qualifier FROM parts WHERE len(pr) >= 2
)
