SELECT user_name, database_name, debug_query_string,
       count(*) AS records, count(DISTINCT event_detail) AS bind_lists, max(event_detail) AS kept_list
FROM query_log
WHERE starts_with(event_detail, 'parameters: $1 = ')
GROUP BY user_name, database_name, debug_query_string
