WITH busiest AS (
    SELECT run_timestamp FROM replay_results WHERE run_timestamp IS NOT NULL
    GROUP BY run_timestamp ORDER BY count(*) DESC, run_timestamp ASC LIMIT 1
)
SELECT sequence, userquery, statement, output, CASE WHEN split_part(output, chr(10), 1) <> '' THEN string_split(split_part(output, chr(10), 1), '"')[1] || coalesce(string_split(split_part(output, chr(10), 1), '"')[3], '') END AS signature
FROM replay_results
WHERE run_timestamp = (SELECT run_timestamp FROM busiest) AND success = false
