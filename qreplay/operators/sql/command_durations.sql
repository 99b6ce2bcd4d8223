WITH durations AS (
    SELECT session_start_time, gp_session_id, process_id, gp_command_count,
           max(user_name) AS user_name, max(database_name) AS database_name,
           max(debug_query_string) AS debug_query_string,
           max(CAST(regexp_extract(event_message, '^duration: ([0-9]+(\.[0-9]+)?) ms$', 1) AS DOUBLE)) AS duration_ms
    FROM query_log
    WHERE session_start_time IS NOT NULL AND gp_session_id IS NOT NULL AND process_id IS NOT NULL
      AND gp_command_count IS NOT NULL AND regexp_matches(event_message, '^duration: ([0-9]+(\.[0-9]+)?) ms$')
    GROUP BY session_start_time, gp_session_id, process_id, gp_command_count
)
SELECT * FROM durations
