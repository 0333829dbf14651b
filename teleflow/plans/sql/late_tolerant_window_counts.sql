WITH a AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm FROM call_records),
s AS (SELECT * FROM a WHERE call_type = 'success'),
w AS (SELECT s.*, x.window_start, x.window_start + 10000 AS window_end FROM s CROSS JOIN LATERAL (SELECT CAST(floor(s.call_time / 5000.0) AS BIGINT) * 5000 - 5000 * k AS window_start FROM range(2) r(k)) x),
st AS (
    SELECT *, CASE WHEN wm IS NULL OR wm < window_end - 1 THEN 'on_time'
                   WHEN wm < window_end + 4999 THEN 'late' ELSE 'dropped' END AS status
    FROM w
)
SELECT sid, window_start, window_end, count(*) AS calls, count(*) FILTER (WHERE status = 'late') AS late_calls
FROM st WHERE status <> 'dropped'
GROUP BY ALL
