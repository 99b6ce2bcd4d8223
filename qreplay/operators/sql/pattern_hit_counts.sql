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
texts AS (
    SELECT debug_query_string, count(*) AS records, count(DISTINCT user_name) AS users
    FROM query_log WHERE debug_query_string IS NOT NULL
    GROUP BY debug_query_string
),
hits AS (
    SELECT p.pattern_no, count(*) AS statements, sum(t.records) AS records
    FROM pats p JOIN texts t ON regexp_full_match(lower(t.debug_query_string), p.rx)
    GROUP BY p.pattern_no
)
SELECT e.pattern_no, e.query_pattern,
       CAST(coalesce(h.statements, 0) AS BIGINT) AS statements,
       CAST(coalesce(h.records, 0) AS BIGINT) AS records
FROM exclusion_patterns e LEFT JOIN hits h ON h.pattern_no = e.pattern_no
