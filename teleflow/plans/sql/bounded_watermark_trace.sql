SELECT seq, sid, call_time,
       max(call_time) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_time,
       max(call_time) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 3000 AS watermark
FROM call_records
