WITH logins AS (SELECT DISTINCT ON (seq) * FROM login_events),
steps AS (SELECT *, login_time - lag(login_time) OVER (PARTITION BY id ORDER BY login_time, seq) AS gap FROM logins),
numbered AS (SELECT *, sum((gap IS NULL OR gap >= 1800)::INT) OVER w AS session,
                    sum((gap IS NULL OR gap >= 1800 OR event_type IS DISTINCT FROM 'fail')::INT) OVER w AS run
             FROM steps WINDOW w AS (PARTITION BY id ORDER BY login_time, seq)),
runs AS (SELECT id, session, run, min(login_time) AS s, max(login_time) AS e, count(*) AS n, count(*) FILTER (event_type = 'fail') AS f
         FROM numbered GROUP BY ALL)
SELECT id, min(s) AS session_start, max(e) AS session_end, sum(n)::BIGINT AS events, sum(f)::BIGINT AS failures, max(f) AS longest_fail_run
FROM runs GROUP BY id, session
