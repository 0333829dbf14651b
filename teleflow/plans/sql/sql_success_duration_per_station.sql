SELECT sid, CAST(sum(duration) AS BIGINT) AS d_c
FROM call_records WHERE call_type = 'success'
GROUP BY sid
