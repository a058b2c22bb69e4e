SELECT kafka_partition, kafka_offset,
       arg_min(batch_id, (arrival_ts, batch_id, attempt)) AS batch_id,
       min(arrival_ts) AS arrival_ts,
       any_value(msg_key) AS msg_key, any_value(value) AS value
FROM order_msgs GROUP BY kafka_partition, kafka_offset
