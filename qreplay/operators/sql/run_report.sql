WITH stats AS (
    SELECT run_timestamp, count(*) AS executed, count(*) FILTER (WHERE success) AS succeeded
    FROM replay_results GROUP BY run_timestamp
)
SELECT r.run_timestamp, r.result_table, r.replay_database, r.log_file_name, r.mode,
       CASE WHEN r.mode = 'session' THEN 'session' ELSE 'distinct' END AS mode_used,
       r.lanes, r.optimizer, r.statement_timeout, r.standard_conforming_strings, r.run_explain, r.ended_at,
       coalesce(s.executed, 0) AS executed, coalesce(s.succeeded, 0) AS succeeded,
       coalesce(s.executed - s.succeeded, 0) AS failed
FROM replay_runs r LEFT JOIN stats s ON r.run_timestamp = s.run_timestamp
