-- with: access
SELECT file_name, line_no, uri, ua, ip, loc, status, sc_bytes, cs_bytes, method, referer, result_type, time_taken, protocol
FROM access_records
