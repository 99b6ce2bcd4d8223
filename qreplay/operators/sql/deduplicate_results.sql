SELECT min(sequence) AS sequence, run_timestamp, userquery, database, statement, query_length,
       success, output, timestamp_start, timestamp_end, count(*) AS copies
FROM replay_results
GROUP BY ALL
