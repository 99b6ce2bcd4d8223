SELECT * FROM query_log
WHERE NOT starts_with(event_message, 'duration:')
