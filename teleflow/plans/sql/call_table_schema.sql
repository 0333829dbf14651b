SELECT * FROM (VALUES
    (1, 'seq', 'bigint'), (2, 'sid', 'string'), (3, 'call_out', 'string'), (4, 'call_in', 'string'),
    (5, 'call_type', 'string'), (6, 'call_time', 'bigint'), (7, 'duration', 'bigint'),
    (8, 'event_time', 'timestamp')
) t(position, column_name, data_type)
WHERE EXISTS (SELECT 1 FROM call_records)
