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
      AND database_name = 'retail_dw'
),
ranked AS (
    SELECT *,
           max(CASE WHEN starts_with(event_detail, 'parameters: $1 = ') THEN event_detail END) OVER (PARTITION BY session_start_time, gp_session_id, process_id, gp_command_count) AS bind,
           rank() OVER (PARTITION BY session_start_time, gp_session_id, process_id, gp_command_count ORDER BY event_time ASC NULLS LAST) AS rk
    FROM kept
),
firsts AS (
    SELECT * FROM ranked r
    WHERE rk = 1
      AND NOT EXISTS (SELECT 1 FROM pats WHERE regexp_full_match(lower(r.debug_query_string), pats.rx))
),
shaped AS (
    SELECT user_name, database_name, debug_query_string, bind AS event_detail,
           substr(gp_session_id, 4) AS session_id,
           CAST(coalesce(((TRY_CAST(substr(gp_session_id, 4) AS INTEGER) % 10) + 10) % 10, 0) AS INTEGER) AS lane,
           TRY_CAST(substr(gp_command_count, 4) AS INTEGER) AS command_no,
           CAST(length(debug_query_string) AS INTEGER) AS query_length,
           session_start_time, event_time
    FROM firsts
),
sw AS (
    SELECT user_name, database_name, debug_query_string, event_detail, session_id, lane, command_no, query_length,
           count(*) OVER (PARTITION BY lane) AS lane_size,
           rank() OVER (PARTITION BY lane ORDER BY session_id ASC NULLS LAST, command_no ASC NULLS LAST,
                                                   session_start_time ASC NULLS LAST, event_time ASC NULLS LAST) AS position
    FROM shaped
),
lanes AS (SELECT lane, count(*) AS s FROM sw GROUP BY lane),
points AS (SELECT lane, s, unnest(range(1, s + 1)) AS p FROM lanes)
SELECT lane, CAST(p AS BIGINT) AS done, p / s AS fraction
FROM points
WHERE p % greatest(1, s // 40) = 0 OR p = s
