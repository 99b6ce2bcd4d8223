SELECT * FROM query_log
WHERE NOT starts_with(event_message, 'duration:')
      AND NOT (event_message ILIKE 'execute %: insert%values%(%)%')
      AND NOT contains(lower(debug_query_string), 'begin')
      AND NOT contains(lower(debug_query_string), 'commit')
  AND database_name = 'retail_dw'
