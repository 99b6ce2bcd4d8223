WITH base AS (
    SELECT *, date_diff('second', timestamp_start, timestamp_end) AS seconds
    FROM replay_results
    WHERE run_timestamp IS NOT NULL AND timestamp_start IS NOT NULL AND timestamp_end IS NOT NULL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY run_timestamp ORDER BY seconds DESC, sequence ASC) AS INTEGER) AS rank
    FROM base
)
SELECT run_timestamp, rank, sequence, userquery, statement, seconds, success
FROM ranked WHERE rank <= 20
