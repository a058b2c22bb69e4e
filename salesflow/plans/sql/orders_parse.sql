WITH {orders_base}
SELECT batch_id, attempt, kafka_partition, kafka_offset, order_id, order_amt, create_date, province_id
FROM del_p WHERE reason IS NULL
