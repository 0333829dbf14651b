SELECT call_type, count(*) AS rows,
       coalesce(call_type IN ('success', 'fail', 'busy', 'barring'), false) AS is_valid
FROM call_records
GROUP BY call_type
