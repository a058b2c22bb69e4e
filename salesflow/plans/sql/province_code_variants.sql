WITH {orders_base},
codes AS (
  SELECT province_id, CASE WHEN ltrim(province_id, '0') = '' THEN '0' ELSE ltrim(province_id, '0') END AS canonical,
         count(*) AS n_orders
  FROM orders GROUP BY province_id
)
SELECT province_id, canonical, n_orders FROM codes
WHERE canonical IN (SELECT canonical FROM codes GROUP BY canonical HAVING count(*) > 1)
