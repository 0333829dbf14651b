WITH per_caller AS (
    SELECT CAST(floor(call_time / 3600000.0) AS BIGINT) * 3600000 AS hour_start, call_out, count(*) AS calls
    FROM call_records GROUP BY ALL
), ranked AS (
    SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY calls DESC, call_out) AS INTEGER) AS rank,
           call_out, calls
    FROM per_caller
)
SELECT * FROM ranked WHERE rank <= 10
