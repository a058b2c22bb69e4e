WITH {orders_base}, {requests_base},
per_tok AS (
  SELECT p.request_id, len(p.pr) >= 2 AS valid,
         EXISTS (SELECT 1 FROM rec_totals t WHERE t.create_date = p.pr[1]
                 AND (p.pr[2] = 'amt_' || t.province_id OR p.pr[2] = 'num_' || t.province_id)) AS found
  FROM parts p
)
SELECT r.request_id, r.func,
       CAST(count(t.request_id) AS BIGINT) AS n_tokens,
       CAST(coalesce(sum(CASE WHEN NOT t.valid THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_rejected,
       CAST(coalesce(sum(CASE WHEN t.valid AND NOT t.found THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_missing
FROM lookup_requests r LEFT JOIN per_tok t USING (request_id)
GROUP BY r.request_id, r.func
