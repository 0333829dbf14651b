WITH w AS (
    SELECT c.*, x.window_start
    FROM call_records c
    CROSS JOIN LATERAL (
        SELECT CAST(floor(c.call_time / 5000.0) AS BIGINT) * 5000 - 5000 * k AS window_start
        FROM range(2) r(k)
    ) x
    WHERE c.call_type = 'success'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sid, window_start
                                 ORDER BY duration DESC NULLS LAST, seq DESC) AS rn
    FROM w
)
SELECT sid, window_start, window_start + 10000 AS window_end, seq, call_out, call_in, call_time, duration
FROM ranked WHERE rn = 1
