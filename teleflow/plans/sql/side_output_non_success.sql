SELECT seq, sid, call_out, call_in, call_type, call_time, duration,
       CASE WHEN call_type = 'success' THEN 'main' ELSE 'not_success' END AS route
FROM call_records
