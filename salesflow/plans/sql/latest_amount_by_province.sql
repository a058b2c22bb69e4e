WITH {orders_base}
SELECT province_id,
       arg_max(order_id, (arrival_ts, kafka_partition, kafka_offset)) AS order_id,
       arg_max(order_amt, (arrival_ts, kafka_partition, kafka_offset)) AS order_amt,
       arg_max(create_date, (arrival_ts, kafka_partition, kafka_offset)) AS create_date,
       max(arrival_ts) AS arrival_ts
FROM orders GROUP BY province_id
