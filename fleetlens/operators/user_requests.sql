-- User requests with their session and batch text; CR and LF removed; times to the nearest minute.
WITH t AS (SELECT DISTINCT ON (server_name, captured_at, sql_handle) server_name, captured_at,
                  sql_handle, text FROM sql_texts)
SELECT r.server_name, r.captured_at, r.session_id, r.request_id, r.database_id,
       r.blocking_session_id, r.wait_type, s.original_login_name AS login, r.total_elapsed_time,
       s.host_name, s.client_interface_name, s.status AS session_status,
       date_trunc('minute', s.login_time + INTERVAL '30001 milliseconds') AS login_time_min,
       s.program_name,
       date_trunc('minute', r.start_time + INTERVAL '30001 milliseconds') AS start_time_min,
       r.wait_time, r.cpu_time, r.wait_resource, r.status AS request_status, r.user_id,
       r.open_transaction_count, r.percent_complete, r.command,
       replace(replace(t.text, chr(13), ''), chr(10), '') AS request_text
FROM requests r JOIN t USING (server_name, captured_at, sql_handle)
JOIN sessions s USING (server_name, captured_at, session_id)
WHERE r.session_id > 50
