"""All named jobs by name, for command-line runs and tests."""

from __future__ import annotations

from teleflow.plans import arrival, behaviour, call_reports, call_windows, ingest, occupancy, processing_time, queue_jobs, statements, words

JOBS = {
    "tumbling_success_stats": call_windows.tumbling_success_stats,
    "sql_tumbling_success_stats": call_windows.sql_tumbling_success_stats,
    "sliding_success_duration": call_windows.sliding_success_duration,
    "tumbling_call_counts": call_windows.tumbling_call_counts,
    "sliding_call_counts": call_windows.sliding_call_counts,
    "global_call_windows": call_windows.global_call_windows,
    "longest_call_per_window": call_windows.longest_call_per_window,
    "named_longest_calls": call_windows.named_longest_calls,
    "station_hourly_summary": call_reports.station_hourly_summary,
    "top_callers_per_hour": call_reports.top_callers_per_hour,
    "approx_distinct_callers_per_hour": call_reports.approx_distinct_callers_per_hour,
    "approx_success_duration_quantiles": call_reports.approx_success_duration_quantiles,
    "call_type_profile": call_reports.call_type_profile,
    "directory_conflicts": call_reports.directory_conflicts,
    "calls_per_station": call_reports.calls_per_station,
    "sql_success_duration_per_station": call_reports.sql_success_duration_per_station,
    "batch_word_count": words.batch_word_count,
    "line_tokens": words.line_tokens,
    "table_function_word_count": words.table_function_word_count,
    "running_word_count": words.running_word_count,
    "approx_top_words": words.approx_top_words,
    "word_counts_to_queue": words.word_counts_to_queue,
    "uppercase_lines_to_queue": words.uppercase_lines_to_queue,
    "lines_to_list_store": words.lines_to_list_store,
    "ingest_call_lines": ingest.ingest_call_lines,
    "csv_call_table": ingest.csv_call_table,
    "union_call_feeds": ingest.union_call_feeds,
    "queue_values_suffixed": queue_jobs.queue_values_suffixed,
    "queue_key_value_text": queue_jobs.queue_key_value_text,
    "queue_key_value_map": queue_jobs.queue_key_value_map,
    "queue_key_value_pairs": queue_jobs.queue_key_value_pairs,
    "queue_text_word_count": queue_jobs.queue_text_word_count,
    "queue_call_ingest": queue_jobs.queue_call_ingest,
    "watermark_trace": arrival.watermark_trace,
    "bounded_watermark_trace": arrival.bounded_watermark_trace,
    "late_tolerant_window_counts": arrival.late_tolerant_window_counts,
    "late_calls_side_output": arrival.late_calls_side_output,
    "stream_tumbling_success_stats": arrival.stream_tumbling_success_stats,
    "stream_sliding_success_duration": arrival.stream_sliding_success_duration,
    "stream_longest_call_per_window": arrival.stream_longest_call_per_window,
    "running_success_duration": arrival.running_success_duration,
    "calls_per_station_changelog": arrival.calls_per_station_changelog,
    "caller_intervals": arrival.caller_intervals,
    "caller_intervals_since_previous": arrival.caller_intervals_since_previous,
    "callee_failure_alerts": behaviour.callee_failure_alerts,
    "login_failure_bursts": behaviour.login_failure_bursts,
    "stream_login_failure_bursts": behaviour.stream_login_failure_bursts,
    "processing_time_station_counts": processing_time.processing_time_station_counts,
    "processing_time_sliding_counts": processing_time.processing_time_sliding_counts,
    "processing_time_window_process": processing_time.processing_time_window_process,
    "processing_time_global_window": processing_time.processing_time_global_window,
    "processing_time_failure_alerts": processing_time.processing_time_failure_alerts,
    "failure_anomaly_model": call_reports.failure_anomaly_model,
    "ingest_quarantine": ingest.ingest_quarantine,
    "csv_skipped_lines": ingest.csv_skipped_lines,
    "queue_call_quarantine": queue_jobs.queue_call_quarantine,
    "callee_failure_bursts": behaviour.callee_failure_bursts,
    "station_failure_share_by_hour": behaviour.station_failure_share_by_hour,
    "hot_station_load": call_reports.hot_station_load,
    "logins_after_failure_bursts": behaviour.logins_after_failure_bursts,
    "login_sessions": behaviour.login_sessions,
    "sql_success_duration_additions": arrival.sql_success_duration_additions,
    "watermark_delay_losses": arrival.watermark_delay_losses,
    "station_traffic_by_hour": occupancy.station_traffic_by_hour,
    "cloned_number_calls": occupancy.cloned_number_calls,
    "busy_call_causes": occupancy.busy_call_causes,
    "station_movements": occupancy.station_movements,
    "subscriber_usage_statements": statements.subscriber_usage_statements,
}
