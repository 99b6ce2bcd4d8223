SELECT database_name, nullif(lower(regexp_extract(debug_query_string, '[^ \t\n\r\f\v]+', 0)), '') AS statement_type,
       count(*) AS statements, count(DISTINCT user_name) AS users
FROM query_log
WHERE (starts_with(event_message, 'statement: ') OR starts_with(event_message, 'execute '))
  AND debug_query_string IS NOT NULL
GROUP BY ALL
