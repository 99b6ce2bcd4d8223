SELECT run_timestamp, nullif(lower(regexp_extract(CASE WHEN starts_with(statement, 'EXPLAIN ') THEN substr(statement, 9) ELSE statement END, '[^ \t\n\r\f\v]+', 0)), '') AS statement_type,
       count(*) AS executed, count(*) FILTER (WHERE coalesce(success, false) = false) AS failed,
       count(*) FILTER (WHERE coalesce(success, false) = false) / count(*) AS fail_rate
FROM replay_results
GROUP BY ALL
