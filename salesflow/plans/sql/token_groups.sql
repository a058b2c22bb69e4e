SELECT token, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\x0B\f\r]+')) AS token FROM order_msgs)
GROUP BY token
