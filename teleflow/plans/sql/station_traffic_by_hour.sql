WITH calls AS (
  SELECT seq, any_value(sid) AS sid, any_value(call_time) AS s, any_value(call_time + duration * 1000) AS e
  FROM call_records WHERE call_type = 'success' AND duration BETWEEN 1 AND 86400 GROUP BY seq),
hours AS (SELECT sid, s, e, unnest(range(s - ((s % 3600000) + 3600000) % 3600000, e, 3600000)) AS hour_start FROM calls),
busy AS (SELECT sid, hour_start, sum(least(e, hour_start + 3600000) - greatest(s, hour_start))::BIGINT AS busy_ms
         FROM hours GROUP BY ALL),
moments AS (SELECT DISTINCT sid, hour_start, greatest(s, hour_start) AS t FROM hours),
counted AS (SELECT m.sid, m.hour_start, m.t, count(*) AS n FROM moments m JOIN hours h
            ON h.sid = m.sid AND h.hour_start = m.hour_start AND h.s <= m.t AND m.t < h.e GROUP BY ALL),
peaks AS (SELECT sid, hour_start, max(n) AS peak_calls FROM counted GROUP BY ALL)
SELECT sid, hour_start, busy_ms, peak_calls, min(t) AS peak_time
FROM busy JOIN peaks USING (sid, hour_start) JOIN counted USING (sid, hour_start)
WHERE n = peak_calls GROUP BY ALL
