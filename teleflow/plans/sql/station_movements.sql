WITH calls AS (SELECT DISTINCT ON (seq) seq, call_out, sid, call_time FROM call_records),
steps AS (SELECT call_out, sid, call_time, lag(sid) OVER w AS from_sid, lag(call_time) OVER w AS from_time
          FROM calls WINDOW w AS (PARTITION BY call_out ORDER BY call_time, seq))
SELECT from_sid, sid AS to_sid, count(*) AS moves, count(DISTINCT call_out) AS callers, min(call_time - from_time) AS fastest_ms
FROM steps WHERE from_sid <> sid GROUP BY ALL
