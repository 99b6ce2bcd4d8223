SELECT run_timestamp, userquery,
       count(*) AS executed,
       count(*) FILTER (WHERE coalesce(success, false) = false) AS failed,
       count(DISTINCT statement) FILTER (WHERE coalesce(success, false) = false) AS distinct_failed,
       count(DISTINCT CASE WHEN split_part(output, chr(10), 1) <> '' THEN string_split(split_part(output, chr(10), 1), '"')[1] || coalesce(string_split(split_part(output, chr(10), 1), '"')[3], '') END) FILTER (WHERE coalesce(success, false) = false) AS signatures
FROM replay_results
GROUP BY run_timestamp, userquery
