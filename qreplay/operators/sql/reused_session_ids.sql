SELECT gp_session_id,
       count(DISTINCT session_start_time) AS starts,
       min(session_start_time) AS first_start,
       max(session_start_time) AS last_start,
       count(*) AS records
FROM query_log
WHERE gp_session_id IS NOT NULL AND session_start_time IS NOT NULL
GROUP BY gp_session_id
HAVING count(DISTINCT session_start_time) >= 2
