WITH busiest AS (
    SELECT run_timestamp FROM replay_results WHERE run_timestamp IS NOT NULL
    GROUP BY run_timestamp ORDER BY count(*) DESC, run_timestamp ASC LIMIT 1
)
SELECT sequence,
       coalesce(strftime(run_timestamp, '%Y%m%d  %H:%M:%S'), '') || '~' ||
       '"' || coalesce(replace(userquery, '"', '""'), '') || '"~' ||
       '"' || coalesce(replace(database, '"', '""'), '') || '"~' ||
       '"' || coalesce(replace(statement, '"', '""'), '') || '"~' ||
       coalesce(CAST(query_length AS VARCHAR), '') || '~' ||
       CASE WHEN success THEN '"True"' WHEN NOT success THEN '"False"' ELSE '""' END || '~' ||
       '"' || coalesce(replace(output, '"', '""'), '') || '"~' ||
       coalesce(strftime(timestamp_start, '%Y%m%d %H:%M:%S'), '') || '~' ||
       coalesce(strftime(timestamp_end, '%Y%m%d %H:%M:%S'), '') AS line
FROM replay_results
WHERE run_timestamp = (SELECT run_timestamp FROM busiest)
