SELECT event_time, user_name, database_name, process_id, thread_id, remote_host, remote_port, session_start_time, transaction_id, gp_session_id, gp_command_count, gp_segment, slice_id, distr_tranx_id, local_tranx_id, sub_tranx_id, event_severity, sql_state_code, event_message, event_detail, event_hint, internal_query, internal_query_pos, event_context, debug_query_string, error_cursor_pos, func_name, file_name, file_line, stack_trace, file_id
FROM (
    SELECT *, rank() OVER (PARTITION BY session_start_time, gp_session_id, process_id, gp_command_count ORDER BY event_time ASC NULLS LAST) AS rk
    FROM query_log
)
WHERE rk = 1
