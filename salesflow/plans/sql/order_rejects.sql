WITH {orders_base}
SELECT batch_id, attempt, kafka_partition, kafka_offset, value, reason
FROM del_p WHERE reason IS NOT NULL
