SELECT run_timestamp, CASE WHEN split_part(output, chr(10), 1) <> '' THEN string_split(split_part(output, chr(10), 1), '"')[1] || coalesce(string_split(split_part(output, chr(10), 1), '"')[3], '') END AS signature, count(*) AS n
FROM replay_results
WHERE success = false
GROUP BY ALL
