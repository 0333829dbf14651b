WITH c AS (SELECT sid, CAST(floor(call_time / 60000.0) AS BIGINT) * 60000 AS minute_start FROM call_records),
s AS (SELECT sid, minute_start, count(*) AS calls FROM c GROUP BY ALL),
m AS (SELECT minute_start, count(*) AS all_calls FROM c GROUP BY ALL)
SELECT s.sid, s.minute_start, s.calls, m.all_calls, s.calls / m.all_calls AS share
FROM s JOIN m USING (minute_start)
