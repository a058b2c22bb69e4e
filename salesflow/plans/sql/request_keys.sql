WITH {requests_base}
SELECT request_id, pos, create_date, qualifier FROM keys
