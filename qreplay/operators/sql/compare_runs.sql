WITH top2 AS (
    SELECT run_timestamp FROM replay_results WHERE run_timestamp IS NOT NULL
    GROUP BY run_timestamp ORDER BY count(*) DESC, run_timestamp ASC LIMIT 2
),
pair AS (SELECT run_timestamp, run_timestamp = min(run_timestamp) OVER () AS is_a FROM top2),
agg AS (
    SELECT r.userquery, CASE WHEN starts_with(r.statement, 'EXPLAIN ') THEN substr(r.statement, 9) ELSE r.statement END AS key_text,
           count(*) FILTER (WHERE p.is_a) AS a_rows,
           count(*) FILTER (WHERE p.is_a AND coalesce(r.success, false) = false) AS a_failed,
           count(*) FILTER (WHERE NOT p.is_a) AS b_rows,
           count(*) FILTER (WHERE NOT p.is_a AND coalesce(r.success, false) = false) AS b_failed
    FROM replay_results r JOIN pair p ON r.run_timestamp = p.run_timestamp
    GROUP BY ALL
),
st AS (
    SELECT *, CASE WHEN b_rows = 0 THEN 'only_a' WHEN a_rows = 0 THEN 'only_b'
                   WHEN a_failed = 0 AND b_failed > 0 THEN 'new_failure'
                   WHEN a_failed > 0 AND b_failed = 0 THEN 'fixed' ELSE 'same' END AS status
    FROM agg
)
SELECT * FROM st WHERE status <> 'same'
