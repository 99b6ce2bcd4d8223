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
)
SELECT * FROM query_log q
WHERE q.debug_query_string IS NULL
   OR NOT EXISTS (SELECT 1 FROM pats WHERE regexp_full_match(lower(q.debug_query_string), pats.rx))
