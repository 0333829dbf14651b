WITH calls AS (SELECT DISTINCT ON (seq) * FROM call_records),
held AS (SELECT seq, call_time AS s, call_time + duration * 1000 AS e, unnest([call_out, call_in]) AS number
         FROM calls WHERE call_type = 'success' AND duration > 0)
SELECT b.seq, b.sid, b.call_in, b.call_time, -max((h.e, -h.seq))[2] AS blocking_seq, max(h.e) AS free_time
FROM calls b LEFT JOIN held h ON h.number = b.call_in AND h.s <= b.call_time AND b.call_time < h.e
WHERE b.call_type = 'busy' AND b.call_in IS NOT NULL
GROUP BY ALL
