WITH p AS (SELECT line_id, string_split(value, ',') AS parts FROM call_log_lines)
SELECT line_id, parts[1] AS sid, parts[2] AS call_out, parts[3] AS call_in, parts[4] AS call_type,
       CAST(parts[5] AS BIGINT) AS call_time, CAST(parts[6] AS BIGINT) AS duration
FROM p
WHERE len(parts) = 6
  AND regexp_full_match(parts[5], '-?[0-9]+') AND TRY_CAST(parts[5] AS BIGINT) IS NOT NULL
  AND regexp_full_match(parts[6], '-?[0-9]+') AND TRY_CAST(parts[6] AS BIGINT) IS NOT NULL
