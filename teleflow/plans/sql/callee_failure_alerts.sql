WITH RECURSIVE r AS (
    SELECT call_in, call_time AS t, coalesce(call_type = 'fail', false) AS is_fail,
           row_number() OVER (PARTITION BY call_in ORDER BY call_time, seq) AS rn
    FROM call_records
    WHERE call_in IS NOT NULL
),
walk(call_in, rn, pending, pending_fail, fired_at, fired_fail) AS (
    SELECT call_in, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT FROM r WHERE rn = 1
    UNION ALL
    SELECT w.call_in, r.rn,
           CASE WHEN w.pending IS NOT NULL AND w.pending > r.t THEN (CASE WHEN r.is_fail THEN w.pending END)
                WHEN r.is_fail THEN r.t + 5000 END,
           CASE WHEN w.pending IS NOT NULL AND w.pending > r.t THEN (CASE WHEN r.is_fail THEN w.pending_fail END)
                WHEN r.is_fail THEN r.t END,
           CASE WHEN w.pending IS NOT NULL AND w.pending <= r.t THEN w.pending END,
           CASE WHEN w.pending IS NOT NULL AND w.pending <= r.t THEN w.pending_fail END
    FROM walk w JOIN r ON r.call_in = w.call_in AND r.rn = w.rn + 1
),
last_rows AS (SELECT call_in, max(rn) AS rn FROM r GROUP BY call_in)
SELECT call_in, fired_at AS alert_time, fired_fail AS fail_time FROM walk WHERE fired_at IS NOT NULL
UNION ALL
SELECT w.call_in, w.pending, w.pending_fail
FROM walk w JOIN last_rows l ON l.call_in = w.call_in AND l.rn = w.rn
WHERE w.pending IS NOT NULL
