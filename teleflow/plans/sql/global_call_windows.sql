SELECT CAST(floor(call_time / 2000.0) AS BIGINT) * 2000 AS window_start,
       CAST(floor(call_time / 2000.0) AS BIGINT) * 2000 + 2000 AS window_end,
       count(*) AS calls
FROM call_records
GROUP BY ALL
