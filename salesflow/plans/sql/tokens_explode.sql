WITH {requests_base}
SELECT request_id, pos, token FROM toks
