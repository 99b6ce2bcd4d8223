SELECT run_timestamp, count(*) AS executed,
       count(*) FILTER (WHERE success) AS succeeded,
       count(*) - count(*) FILTER (WHERE success) AS failed
FROM replay_results
GROUP BY run_timestamp
