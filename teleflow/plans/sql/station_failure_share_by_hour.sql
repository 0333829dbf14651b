SELECT sid,
       CAST(floor(((call_time % 86400000 + 86400000) % 86400000) / 3600000.0) AS INTEGER) AS hour_of_day,
       count(*) AS calls,
       count(*) FILTER (WHERE call_type = 'fail') AS fails,
       count(*) FILTER (WHERE call_type = 'fail') / count(*) AS fail_share
FROM call_records
GROUP BY ALL
