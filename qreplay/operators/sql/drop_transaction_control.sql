SELECT * FROM query_log
WHERE NOT contains(lower(debug_query_string), 'begin')
  AND NOT contains(lower(debug_query_string), 'commit')
