SELECT event_time, session_start_time, gp_session_id, process_id, gp_command_count,
       event_message,
       max(CASE WHEN starts_with(event_detail, 'parameters: $1 = ') THEN event_detail END) OVER (PARTITION BY session_start_time, gp_session_id, process_id, gp_command_count) AS bind_list
FROM query_log
