SELECT session_start_time, gp_session_id, process_id,
       max(user_name) AS user_name, max(database_name) AS database_name,
       count(*) AS records, count(DISTINCT gp_command_count) AS commands,
       count(*) FILTER (WHERE event_severity = 'ERROR') AS errors,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM query_log
WHERE gp_session_id IS NOT NULL
GROUP BY session_start_time, gp_session_id, process_id
