SELECT c.sid, w.window_start, w.window_start + 5000 AS window_end, count(*) AS calls
FROM call_records c
CROSS JOIN LATERAL (
    SELECT CAST(floor(c.call_time / 3000.0) AS BIGINT) * 3000 - 3000 * k AS window_start
    FROM range(2) r(k)
) w
WHERE w.window_start + 5000 > c.call_time
GROUP BY ALL
