SELECT substr(event_time, 1, 10) AS log_day, database_name, user_name,
       count(*) AS records,
       count(DISTINCT CASE WHEN gp_command_count IS NOT NULL THEN row(session_start_time, gp_session_id, process_id, gp_command_count) END) AS commands,
       count(*) FILTER (WHERE starts_with(event_message, 'statement: ') OR starts_with(event_message, 'execute ')) AS statements,
       count(*) FILTER (WHERE event_severity = 'ERROR') AS errors
FROM query_log
WHERE event_time IS NOT NULL
GROUP BY substr(event_time, 1, 10), database_name, user_name
