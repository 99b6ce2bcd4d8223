WITH files AS (
    SELECT file_id, file_path,
           CASE WHEN regexp_matches(file_path, 'srvlog-([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})') THEN
               regexp_extract(file_path, '.*' || 'srvlog-([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})', 1) || ' ' || regexp_extract(file_path, '.*' || 'srvlog-([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})', 2) || ':' ||
               regexp_extract(file_path, '.*' || 'srvlog-([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})', 3) || ':' || regexp_extract(file_path, '.*' || 'srvlog-([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})', 4)
           END AS file_start
    FROM log_files
)
SELECT q.file_id, any_value(f.file_path) AS file_path, any_value(f.file_start) AS file_start,
       count(*) AS records,
       count(*) FILTER (WHERE substr(q.event_time, 1, 19) < f.file_start) AS late_records,
       min(q.event_time) AS earliest_event
FROM query_log q LEFT JOIN files f ON q.file_id = f.file_id
GROUP BY q.file_id
