SELECT sid,
       CAST(floor(call_time / 3600000.0) AS BIGINT) * 3600000 AS hour_start,
       count(*) AS calls,
       count(*) FILTER (WHERE call_type = 'success') AS successes,
       count(*) FILTER (WHERE call_type = 'fail') AS fails,
       count(*) FILTER (WHERE call_type = 'busy') AS busy,
       count(*) FILTER (WHERE call_type = 'barring') AS barring,
       count(*) FILTER (WHERE call_type IS NULL OR call_type NOT IN ('success', 'fail', 'busy', 'barring')) AS other,
       CAST(coalesce(sum(duration) FILTER (WHERE call_type = 'success'), 0) AS BIGINT) AS success_seconds
FROM call_records
GROUP BY ALL
