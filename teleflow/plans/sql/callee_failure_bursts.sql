WITH d AS (
    SELECT DISTINCT call_in, call_time, seq, coalesce(call_type = 'fail', false) AS is_fail
    FROM call_records WHERE call_in IS NOT NULL
), o AS (
    SELECT *, lag(is_fail) OVER w AS prev_fail, lag(call_time) OVER w AS prev_t
    FROM d WINDOW w AS (PARTITION BY call_in ORDER BY call_time, seq)
), f AS (
    SELECT *, CASE WHEN prev_fail IS NULL OR NOT prev_fail OR call_time - prev_t >= 5000 THEN 1 ELSE 0 END AS start
    FROM o WHERE is_fail
), b AS (
    SELECT *, sum(start) OVER (PARTITION BY call_in ORDER BY call_time, seq ROWS UNBOUNDED PRECEDING) AS burst
    FROM f
)
SELECT call_in, min(call_time) AS burst_start, max(call_time) AS burst_end, count(*) AS failures
FROM b GROUP BY call_in, burst
