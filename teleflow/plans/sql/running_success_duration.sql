SELECT seq, sid,
       CAST(coalesce(sum(duration) OVER (PARTITION BY sid ORDER BY seq ROWS UNBOUNDED PRECEDING), 0) AS BIGINT) AS total_duration
FROM call_records
WHERE call_type = 'success'
