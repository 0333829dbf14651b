SELECT sid,
       CAST(floor(call_time / 5000.0) AS BIGINT) * 5000 AS window_start,
       CAST(floor(call_time / 5000.0) AS BIGINT) * 5000 + 5000 AS window_end,
       count(*) AS calls,
       CAST(sum(duration) AS BIGINT) AS total_duration
FROM call_records
WHERE call_type = 'success'
GROUP BY ALL
