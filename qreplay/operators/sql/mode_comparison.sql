WITH pats AS (
    -- SIMILAR TO patterns translated to anchored regular expressions
    SELECT pattern_no, query_pattern,
           '(?s)' || array_to_string(list_transform(
               regexp_extract_all(lower(query_pattern), '(?s)\\.?|\[[^\]]*\]|.'),
               lambda tok: CASE
                   WHEN tok = '%' THEN '.*'
                   WHEN tok = '_' THEN '.'
                   WHEN tok IN ('\d', '\w') THEN tok
                   WHEN tok = '\' THEN '\\'
                   WHEN starts_with(tok, '\') THEN
                       CASE WHEN regexp_full_match(substr(tok, 2, 1), '[\\^$.|?*+()\[\]{}]')
                            THEN '\' || substr(tok, 2, 1) ELSE substr(tok, 2, 1) END
                   WHEN starts_with(tok, '[') AND length(tok) > 1 THEN tok
                   WHEN tok IN ('|', '(', ')', '*', '+', '?', '{', '}') THEN tok
                   WHEN regexp_full_match(tok, '[\\^$.|?*+()\[\]{}]') THEN '\' || tok
                   ELSE tok END), '') AS rx
    FROM exclusion_patterns
    WHERE query_pattern IS NOT NULL
),
kept AS (
    SELECT * FROM query_log
    WHERE NOT starts_with(event_message, 'duration:')
      AND NOT (event_message ILIKE 'execute %: insert%values%(%)%')
      AND NOT contains(lower(debug_query_string), 'begin')
      AND NOT contains(lower(debug_query_string), 'commit')
      AND database_name IS NOT NULL
),
ranked AS (
    SELECT database_name, debug_query_string,
           rank() OVER (PARTITION BY database_name, session_start_time, gp_session_id, process_id, gp_command_count ORDER BY event_time ASC NULLS LAST) AS rk
    FROM kept
),
flagged AS (
    SELECT database_name,
           EXISTS (SELECT 1 FROM pats WHERE regexp_full_match(lower(r.debug_query_string), pats.rx)) AS excluded
    FROM ranked r WHERE rk = 1
),
session AS (
    SELECT database_name, count(*) AS session_before, count(*) FILTER (WHERE NOT excluded) AS session_rows
    FROM flagged GROUP BY database_name
),
groups AS (
    SELECT DISTINCT user_name, database_name, debug_query_string FROM kept
),
dflag AS (
    SELECT database_name,
           EXISTS (SELECT 1 FROM pats WHERE regexp_full_match(lower(g.debug_query_string), pats.rx)) AS excluded
    FROM groups g
),
dist AS (
    SELECT database_name, count(*) AS distinct_before, count(*) FILTER (WHERE NOT excluded) AS distinct_rows
    FROM dflag GROUP BY database_name
)
SELECT coalesce(s.database_name, d.database_name) AS database_name,
       coalesce(session_before, 0) AS session_before, coalesce(session_rows, 0) AS session_rows,
       coalesce(distinct_before, 0) AS distinct_before, coalesce(distinct_rows, 0) AS distinct_rows
FROM session s FULL OUTER JOIN dist d ON s.database_name = d.database_name
