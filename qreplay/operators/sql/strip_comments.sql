SELECT debug_query_string, array_to_string(list_transform(regexp_extract_all(debug_query_string, '''[^'']*''?|/\*(?s:.)*?\*/|[^''/]+|/'), lambda tok: CASE WHEN starts_with(tok, '/*') THEN ' ' ELSE tok END), '') AS stripped
FROM (SELECT DISTINCT debug_query_string FROM query_log WHERE debug_query_string IS NOT NULL)
