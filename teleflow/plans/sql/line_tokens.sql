WITH s AS (SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS arr FROM text_lines),
     e AS (SELECT line_id, arr, unnest(generate_series(1, len(arr))) AS i FROM s)
SELECT line_id, CAST(i - 1 AS INTEGER) AS position, arr[i] AS word, 1 AS one FROM e
