WITH {requests_base}
SELECT create_date, qualifier, count(*) AS est_count FROM keys
GROUP BY ALL HAVING count(*) >= 0.01 * (SELECT count(*) FROM keys)
