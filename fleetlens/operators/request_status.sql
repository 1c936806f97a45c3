-- Every request with its blocker, batch text, session origin, timings and I/O.
WITH t AS (SELECT DISTINCT ON (server_name, captured_at, sql_handle) server_name, captured_at,
                  sql_handle, text FROM sql_texts)
SELECT r.server_name, r.captured_at, r.session_id, r.request_id, r.blocking_session_id,
       r.blocking_session_id <> 0 AS blocked, r.status, r.command, r.database_id, t.text,
       s.host_name, s.program_name, s.login_name, r.total_elapsed_time // 1000 AS elapsed_s,
       r.cpu_time // 1000 AS cpu_s, r.reads + r.logical_reads AS total_reads, r.writes
FROM requests r LEFT JOIN t USING (server_name, captured_at, sql_handle)
LEFT JOIN sessions s USING (server_name, captured_at, session_id)
