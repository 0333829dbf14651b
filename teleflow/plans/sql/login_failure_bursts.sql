WITH o AS (
    SELECT *,
           lead(seq, 1) OVER w AS s2, lead(seq, 2) OVER w AS s3,
           lead(event_type, 1) OVER w AS e2, lead(event_type, 2) OVER w AS e3,
           lead(login_time, 1) OVER w AS t2, lead(login_time, 2) OVER w AS t3
    FROM login_events
    WINDOW w AS (PARTITION BY id ORDER BY login_time, seq)
)
SELECT id, user_name, seq AS first_seq, s2 AS second_seq, s3 AS third_seq,
       login_time AS first_time, t2 AS second_time, t3 AS third_time
FROM o
WHERE event_type = 'fail' AND e2 = 'fail' AND e3 = 'fail' AND t3 - login_time < 10
