SELECT count(*) FILTER (WHERE NOT (
    len(string_split(value, ',')) = 6
    AND coalesce(regexp_full_match(string_split(value, ',')[5], '-?[0-9]+') AND TRY_CAST(string_split(value, ',')[5] AS BIGINT) IS NOT NULL, false)
    AND coalesce(regexp_full_match(string_split(value, ',')[6], '-?[0-9]+') AND TRY_CAST(string_split(value, ',')[6] AS BIGINT) IS NOT NULL, false)
)) AS skipped_lines
FROM call_log_lines
