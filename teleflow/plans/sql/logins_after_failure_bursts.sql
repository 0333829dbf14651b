WITH logins AS (SELECT DISTINCT ON (seq) * FROM login_events),
marked AS (SELECT *, row_number() OVER w AS place, lag(login_time, 3) OVER w AS third_last, lag(login_time) OVER w AS last_time
           FROM logins WINDOW w AS (PARTITION BY id ORDER BY login_time, seq)),
broken AS (SELECT *, coalesce(max(CASE WHEN event_type IS DISTINCT FROM 'fail' THEN place END)
             OVER (PARTITION BY id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS broken_at FROM marked)
SELECT a.seq, a.id, a.user_name, a.login_time, a.place - 1 - a.broken_at AS failures, b.login_time AS first_fail_time
FROM broken a JOIN marked b ON b.id = a.id AND b.place = a.broken_at + 1
WHERE a.event_type = 'success' AND a.place - 1 - a.broken_at >= 3 AND a.last_time - a.third_last < 10
