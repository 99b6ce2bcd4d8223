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
dkept AS (
    SELECT * FROM query_log
    WHERE NOT starts_with(event_message, 'duration:')
      AND NOT (event_message ILIKE 'execute %: insert%values%(%)%')
      AND NOT contains(lower(debug_query_string), 'begin')
      AND NOT contains(lower(debug_query_string), 'commit')
      AND database_name = 'retail_dw'
),
groups AS (
    SELECT user_name, database_name, debug_query_string, max(CASE WHEN starts_with(event_detail, 'parameters: $1 = ') THEN event_detail END) AS event_detail, count(*) AS records
    FROM dkept
    GROUP BY user_name, database_name, debug_query_string
),
dkeep AS (
    SELECT * FROM groups g
    WHERE NOT EXISTS (SELECT 1 FROM pats WHERE regexp_full_match(lower(g.debug_query_string), pats.rx))
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY user_name ASC NULLS LAST, database_name, debug_query_string) AS n
    FROM dkeep
),
dw AS (
    SELECT user_name, database_name, debug_query_string, event_detail,
           CAST(NULL AS VARCHAR) AS session_id, CAST(n % 20 AS INTEGER) AS lane, 0 AS command_no,
           CAST(length(debug_query_string) AS INTEGER) AS query_length,
           count(*) OVER (PARTITION BY n % 20) AS lane_size,
           CAST((n - 1) // 20 + 1 AS BIGINT) AS position
    FROM numbered
)
SELECT user_name, database_name, debug_query_string, event_detail, records FROM dkeep
