WITH recs AS (SELECT DISTINCT batch_id, attempt, kafka_partition, kafka_offset FROM order_msgs),
firsts AS (SELECT batch_id, min(attempt) AS first FROM recs GROUP BY batch_id HAVING min(attempt) <> max(attempt)),
first_recs AS (SELECT r.* FROM recs r JOIN firsts f ON r.batch_id = f.batch_id AND r.attempt = f.first),
att AS (SELECT DISTINCT r.batch_id, r.attempt FROM recs r JOIN firsts USING (batch_id)),
cnt AS (
  SELECT a.batch_id, a.attempt,
    (SELECT count(*) FROM recs r WHERE r.batch_id = a.batch_id AND r.attempt = a.attempt) AS n_records,
    (SELECT count(*) FROM first_recs f WHERE f.batch_id = a.batch_id AND NOT EXISTS (
        SELECT 1 FROM recs r WHERE r.batch_id = a.batch_id AND r.attempt = a.attempt
          AND r.kafka_partition = f.kafka_partition AND r.kafka_offset = f.kafka_offset)) AS n_missing,
    (SELECT count(*) FROM recs r WHERE r.batch_id = a.batch_id AND r.attempt = a.attempt AND NOT EXISTS (
        SELECT 1 FROM first_recs f WHERE f.batch_id = a.batch_id
          AND r.kafka_partition = f.kafka_partition AND r.kafka_offset = f.kafka_offset)) AS n_extra
  FROM att a
)
SELECT batch_id, attempt, n_records, n_missing, n_extra, (n_missing = 0 AND n_extra = 0) AS same_as_first FROM cnt
