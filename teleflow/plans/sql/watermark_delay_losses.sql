WITH arrivals AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM call_records),
calls AS (SELECT sid, top, call_time - ((call_time % 5000) + 5000) % 5000 AS s FROM arrivals WHERE call_type = 'success')
SELECT d::INT AS delay_seconds, count(sid) AS lost_calls, count(DISTINCT (sid, s)) FILTER (sid IS NOT NULL) AS incomplete_windows
FROM range(61) delays(d) LEFT JOIN calls ON top - 1000 * d >= s + 4999
GROUP BY d
