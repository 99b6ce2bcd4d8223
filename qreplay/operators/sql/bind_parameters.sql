SELECT event_time, gp_session_id, gp_command_count, debug_query_string, event_detail,
       array_to_string(list_transform(regexp_extract_all(debug_query_string, '''[^'']*''?|"[^"]*"?|/\*(?s:.)*?\*/|\$[0-9]+|[^''"/$]+|[/$]'), lambda tok: CASE WHEN regexp_full_match(tok, '\$[0-9]+') AND TRY_CAST(substr(tok, 2) AS BIGINT) BETWEEN 1 AND len(CASE WHEN starts_with(event_detail, 'parameters: $1 = ') THEN list_transform(regexp_extract_all(event_detail, '\$[0-9]+ = (''[^'']*(?:''''[^'']*)*''|NULL)', 1), lambda v: CASE WHEN v = 'NULL' THEN NULL ELSE replace(substr(v, 2, length(v) - 2), '''''', '''') END) ELSE [] END) THEN coalesce('''' || replace((CASE WHEN starts_with(event_detail, 'parameters: $1 = ') THEN list_transform(regexp_extract_all(event_detail, '\$[0-9]+ = (''[^'']*(?:''''[^'']*)*''|NULL)', 1), lambda v: CASE WHEN v = 'NULL' THEN NULL ELSE replace(substr(v, 2, length(v) - 2), '''''', '''') END) ELSE [] END)[TRY_CAST(substr(tok, 2) AS BIGINT)], '''', '''''') || '''', 'NULL') ELSE tok END), '') AS bound
FROM query_log
WHERE debug_query_string IS NOT NULL
