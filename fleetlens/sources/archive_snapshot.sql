-- The wait-statistics archive after one run: each key once, with its capture date.
SELECT DISTINCT ON (server_name, captured_at, wait_type) server_name, captured_at,
       CAST(captured_at AS DATE) AS capture_date, wait_type, waiting_tasks_count, wait_time_ms,
       max_wait_time_ms, signal_wait_time_ms
FROM wait_stats
