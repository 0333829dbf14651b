WITH c AS (
    SELECT sid, count(*) OVER (PARTITION BY sid ORDER BY seq ROWS UNBOUNDED PRECEDING) AS version
    FROM call_records
)
SELECT sid, version, true AS is_add, version AS number FROM c
UNION ALL
SELECT sid, version, false AS is_add, version - 1 AS number FROM c WHERE version > 1
