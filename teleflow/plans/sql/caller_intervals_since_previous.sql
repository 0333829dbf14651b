WITH o AS (
    SELECT call_out, seq, call_time,
           row_number() OVER (PARTITION BY call_out ORDER BY seq) AS rn,
           lag(call_time) OVER (PARTITION BY call_out ORDER BY seq) AS prev_time
    FROM call_records
)
SELECT call_out, seq, call_time, call_time - prev_time AS interval_ms FROM o WHERE rn > 1
