WITH {requests_base}
SELECT request_id, pos, token FROM parts WHERE len(pr) < 2
