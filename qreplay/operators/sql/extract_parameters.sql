SELECT event_time, process_id, gp_session_id, gp_command_count, event_detail,
       list_transform(
           regexp_extract_all(event_detail, '\$[0-9]+ = (''[^'']*(?:''''[^'']*)*''|NULL)', 1),
           lambda v: CASE WHEN v = 'NULL' THEN NULL ELSE replace(substr(v, 2, length(v) - 2), '''''', '''') END
       ) AS params
FROM query_log
WHERE starts_with(event_detail, 'parameters: $1 = ')
