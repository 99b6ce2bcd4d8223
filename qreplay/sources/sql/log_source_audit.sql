SELECT q.file_id, f.host, f.file_path, count(*) AS records,
       coalesce(string_split(f.file_path, '/')[-1] GLOB 'srvlog-2026-03-1*.csv.gz', false) AS is_expected
FROM query_log q LEFT JOIN log_files f ON q.file_id = f.file_id
GROUP BY q.file_id, f.host, f.file_path
