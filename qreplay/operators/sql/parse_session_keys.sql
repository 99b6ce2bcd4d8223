SELECT event_time, user_name, database_name, process_id, session_start_time,
       gp_session_id, gp_command_count,
       substr(gp_session_id, 4) AS session_id,
       TRY_CAST(substr(gp_session_id, 4) AS INTEGER) AS session_no,
       TRY_CAST(substr(gp_command_count, 4) AS INTEGER) AS command_no,
       CAST(length(debug_query_string) AS INTEGER) AS query_length,
       CASE WHEN starts_with(event_detail, 'parameters: $1 = ') THEN event_detail END AS bind_list
FROM query_log
