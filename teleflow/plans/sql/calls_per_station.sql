SELECT sid, count(*) AS number FROM call_records GROUP BY sid
