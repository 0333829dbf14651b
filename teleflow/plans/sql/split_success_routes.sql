SELECT seq, sid, call_out, call_in, call_type, call_time, duration,
       CASE WHEN call_type = 'success' THEN 'Success' ELSE 'No Success' END AS route
FROM call_records
