WITH calls AS (SELECT DISTINCT ON (seq) seq, call_out, sid, call_time, duration FROM call_records WHERE call_type = 'success')
SELECT a.seq, a.call_out, a.sid, a.call_time, count(*) AS open_elsewhere
FROM calls a JOIN calls b ON a.call_out = b.call_out AND a.sid <> b.sid
 AND b.duration > 0 AND b.call_time <= a.call_time AND a.call_time < b.call_time + b.duration * 1000
GROUP BY ALL
