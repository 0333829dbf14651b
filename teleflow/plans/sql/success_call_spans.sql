SELECT seq, call_out, call_in,
       strftime(epoch_ms(call_time), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(epoch_ms(call_time + duration * 1000), '%Y-%m-%d %H:%M:%S') AS end_time
FROM call_records
WHERE call_type = 'success'
