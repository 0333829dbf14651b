SELECT 'call' AS source, seq, call_out AS who, call_type AS kind, call_time AS at_ms FROM call_records
UNION ALL
SELECT 'login' AS source, seq, CAST(id AS VARCHAR) AS who, event_type AS kind, login_time * 1000 AS at_ms FROM login_events
