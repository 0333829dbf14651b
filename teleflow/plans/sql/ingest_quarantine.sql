WITH p AS (SELECT line_id, file_name, line_no, value, string_split(value, ',') AS parts FROM call_log_lines),
t AS (SELECT line_id, file_name, line_no, value, len(parts) AS n, regexp_replace(parts[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f5, regexp_replace(parts[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f6 FROM p),
c AS (
    SELECT *, n >= 6 AS enough,
           coalesce(regexp_full_match(f5, '[+-]?[0-9]+') AND TRY_CAST(f5 AS BIGINT) IS NOT NULL, false) AS time_ok,
           coalesce(regexp_full_match(f6, '[+-]?[0-9]+') AND TRY_CAST(f6 AS BIGINT) IS NOT NULL, false) AS dur_ok
    FROM t
)
SELECT line_id, file_name, line_no, value AS text,
       CASE WHEN NOT enough THEN 'wrong number of fields' WHEN NOT time_ok THEN 'bad call_time'
            ELSE 'bad duration' END AS reason
FROM c
WHERE NOT (enough AND time_ok AND dur_ok)
