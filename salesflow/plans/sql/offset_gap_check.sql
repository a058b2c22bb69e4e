WITH recs AS (SELECT DISTINCT kafka_partition, kafka_offset FROM order_msgs)
SELECT kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset, count(*) AS n_records,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS n_gaps
FROM recs GROUP BY kafka_partition
