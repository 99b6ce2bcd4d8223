SELECT debug_query_string, CASE WHEN instr(debug_query_string, '/*') > 0 AND instr(debug_query_string, '*/') > 0 THEN (CASE WHEN instr(debug_query_string, '/*') >= 2 THEN substr(debug_query_string, 1, instr(debug_query_string, '/*') - 2) ELSE '' END) || substr(debug_query_string, instr(debug_query_string, '*/') + 2) ELSE debug_query_string END AS stripped
FROM (SELECT DISTINCT debug_query_string FROM query_log WHERE debug_query_string IS NOT NULL)
