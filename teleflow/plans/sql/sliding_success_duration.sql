SELECT c.sid, w.window_start, w.window_start + 10000 AS window_end,
       CAST(sum(c.duration) AS BIGINT) AS total_duration
FROM call_records c
CROSS JOIN LATERAL (
    SELECT CAST(floor(c.call_time / 5000.0) AS BIGINT) * 5000 - 5000 * k AS window_start
    FROM range(2) r(k)
) w
WHERE c.call_type = 'success'
GROUP BY ALL
