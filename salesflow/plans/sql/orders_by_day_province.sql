WITH {orders_base}
SELECT create_date, province_id, order_num FROM rec_totals
