WITH p AS (SELECT line_id, string_split(value, ',') AS parts FROM call_log_lines),
t AS (
    SELECT line_id, len(parts) AS n,
           regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2, regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
           regexp_replace(parts[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4, regexp_replace(parts[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f5, regexp_replace(parts[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f6
    FROM p
)
SELECT line_id, f1 AS sid, f2 AS call_out, f3 AS call_in, f4 AS call_type,
       CAST(f5 AS BIGINT) AS call_time, CAST(f6 AS BIGINT) AS duration
FROM t
WHERE n >= 6
  AND regexp_full_match(f5, '[+-]?[0-9]+') AND TRY_CAST(f5 AS BIGINT) IS NOT NULL
  AND regexp_full_match(f6, '[+-]?[0-9]+') AND TRY_CAST(f6 AS BIGINT) IS NOT NULL
