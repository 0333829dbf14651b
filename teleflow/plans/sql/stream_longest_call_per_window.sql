WITH a AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm FROM call_records),
s AS (SELECT * FROM a WHERE call_type = 'success'),
w AS (SELECT s.*, x.window_start, x.window_start + 10000 AS window_end FROM s CROSS JOIN LATERAL (SELECT CAST(floor(s.call_time / 5000.0) AS BIGINT) * 5000 - 5000 * k AS window_start FROM range(2) r(k)) x),
c AS (SELECT * FROM w WHERE wm IS NULL OR wm < window_end - 1),
r AS (SELECT *, row_number() OVER (PARTITION BY sid, window_start ORDER BY duration DESC NULLS LAST, seq DESC) AS rn FROM c)
SELECT sid, window_start, window_end, seq, call_out, call_in, call_time, duration FROM r WHERE rn = 1
