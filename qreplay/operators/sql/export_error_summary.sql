WITH run AS (
    SELECT run_timestamp FROM replay_results WHERE success = false AND run_timestamp IS NOT NULL
    GROUP BY run_timestamp ORDER BY count(*) DESC, run_timestamp ASC LIMIT 1
),
summary AS (
    SELECT CASE WHEN split_part(output, chr(10), 1) <> '' THEN string_split(split_part(output, chr(10), 1), '"')[1] || coalesce(string_split(split_part(output, chr(10), 1), '"')[3], '') END AS signature, count(*) AS n
    FROM replay_results
    WHERE success = false AND run_timestamp = (SELECT run_timestamp FROM run)
    GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, signature ASC NULLS LAST) AS INTEGER) AS rank, signature, n
FROM summary
