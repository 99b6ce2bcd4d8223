WITH durations AS (
    SELECT session_start_time, gp_session_id, process_id, gp_command_count,
           max(user_name) AS user_name, max(database_name) AS database_name,
           max(debug_query_string) AS debug_query_string,
           max(CAST(regexp_extract(event_message, '^duration: ([0-9]+(\.[0-9]+)?) ms$', 1) AS DOUBLE)) AS duration_ms
    FROM query_log
    WHERE session_start_time IS NOT NULL AND gp_session_id IS NOT NULL AND process_id IS NOT NULL
      AND gp_command_count IS NOT NULL AND regexp_matches(event_message, '^duration: ([0-9]+(\.[0-9]+)?) ms$')
    GROUP BY session_start_time, gp_session_id, process_id, gp_command_count
),
per_stmt AS (
    SELECT database_name, user_name, debug_query_string,
           count(*) AS commands, sum(duration_ms) AS total_ms, max(duration_ms) AS max_ms
    FROM durations GROUP BY database_name, user_name, debug_query_string
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY database_name
               ORDER BY total_ms DESC NULLS LAST, debug_query_string ASC NULLS LAST, user_name ASC NULLS LAST) AS INTEGER) AS rank
    FROM per_stmt
)
SELECT database_name, rank, user_name, debug_query_string, commands, total_ms, max_ms
FROM ranked WHERE rank <= 20
