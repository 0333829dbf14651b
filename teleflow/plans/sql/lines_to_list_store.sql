SELECT 'l_words' AS list_key, CAST(row_number() OVER (ORDER BY line_id DESC) - 1 AS BIGINT) AS position, value
FROM text_lines
