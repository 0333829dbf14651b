SELECT seq, sid, call_out, call_in, call_time, duration FROM call_records WHERE call_type = 'success'
