WITH c AS (
    SELECT word, count(*) AS est_count
    FROM (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines)
    GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY est_count DESC, word) AS INTEGER) AS rank, word, est_count
FROM c
ORDER BY est_count DESC, word
LIMIT 100
