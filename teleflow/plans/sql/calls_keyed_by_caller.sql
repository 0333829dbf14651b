SELECT seq, sid, call_out, call_in, call_type, call_time, duration FROM call_records
