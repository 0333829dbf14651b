SELECT phone_number, count(DISTINCT name) AS names, count(*) AS rows
FROM phone_directory
GROUP BY phone_number
HAVING count(DISTINCT name) >= 2
