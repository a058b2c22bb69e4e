WITH {orders_base}
SELECT create_date, rank, province_id, order_num FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY create_date ORDER BY order_num DESC, province_id COLLATE "binary") AS INTEGER) AS rank
  FROM rec_totals) WHERE rank <= 5
