SELECT database_name, sql_state_code, CASE WHEN split_part(event_message, chr(10), 1) <> '' THEN string_split(split_part(event_message, chr(10), 1), '"')[1] || coalesce(string_split(split_part(event_message, chr(10), 1), '"')[3], '') END AS signature,
       count(*) AS records, count(DISTINCT row(session_start_time, gp_session_id, process_id, gp_command_count)) AS commands, count(DISTINCT user_name) AS users
FROM query_log
WHERE event_severity = 'ERROR'
GROUP BY ALL
