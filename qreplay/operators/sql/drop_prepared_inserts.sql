SELECT * FROM query_log
WHERE NOT (event_message ILIKE 'execute %: insert%values%(%)%')
