WITH numbered AS (SELECT sid, duration, row_number() OVER (PARTITION BY sid ORDER BY seq) AS place
                  FROM call_records WHERE call_type = 'success'),
totals AS (SELECT sid, place, sum(duration) OVER (PARTITION BY sid ORDER BY place) AS d_c FROM numbered),
steps AS (SELECT *, lag(d_c) OVER (PARTITION BY sid ORDER BY place) AS last_d_c FROM totals)
SELECT sid, row_number() OVER (PARTITION BY sid ORDER BY place) AS version, d_c::BIGINT AS d_c
FROM steps WHERE place = 1 OR d_c IS DISTINCT FROM last_d_c
