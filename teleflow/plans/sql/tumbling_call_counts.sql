SELECT sid,
       CAST(floor(call_time / 5000.0) AS BIGINT) * 5000 AS window_start,
       CAST(floor(call_time / 5000.0) AS BIGINT) * 5000 + 5000 AS window_end,
       count(*) AS calls
FROM call_records
GROUP BY ALL
