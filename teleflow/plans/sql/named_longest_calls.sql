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
), names AS (
    SELECT phone_number, min(name) AS name
    FROM phone_directory WHERE name IS NOT NULL GROUP BY phone_number
)
SELECT r.sid, r.window_start, r.window_start + 10000 AS window_end, r.seq,
       coalesce(a.name, r.call_out) AS caller, coalesce(b.name, r.call_in) AS callee,
       r.call_time, r.duration
FROM ranked r
LEFT JOIN names a ON a.phone_number = r.call_out
LEFT JOIN names b ON b.phone_number = r.call_in
WHERE r.rn = 1
