WITH a AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm FROM call_records)
SELECT seq, sid, call_out, call_in, call_type, call_time, duration
FROM a
WHERE call_type = 'success'
  AND wm IS NOT NULL
  AND wm >= CAST(floor(call_time / 5000.0) AS BIGINT) * 5000 + 10000 + 4999
