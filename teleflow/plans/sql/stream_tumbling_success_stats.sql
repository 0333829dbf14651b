WITH a AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm FROM call_records),
s AS (SELECT *, CAST(floor(call_time / 5000.0) AS BIGINT) * 5000 AS window_start FROM a WHERE call_type = 'success')
SELECT sid, window_start, window_start + 5000 AS window_end, count(*) AS calls,
       CAST(sum(duration) AS BIGINT) AS total_duration
FROM s
WHERE wm IS NULL OR wm < window_start + 4999
GROUP BY ALL
