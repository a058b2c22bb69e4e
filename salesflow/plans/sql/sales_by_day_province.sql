WITH {orders_base}
SELECT create_date, province_id, sum_amt FROM rec_totals
