-- User-request detail of the requests of each capture's ten top blocking sessions.
WITH t AS (SELECT DISTINCT ON (server_name, captured_at, sql_handle) server_name, captured_at,
                  sql_handle, text FROM sql_texts),
c AS (SELECT server_name, captured_at, blocking_session_id AS session_id, COUNT(*) AS blocked_count
      FROM requests WHERE blocking_session_id > 50 GROUP BY ALL),
b AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY server_name, captured_at
                                        ORDER BY blocked_count DESC, session_id) AS INTEGER) AS rank
      FROM c)
SELECT r.server_name, r.captured_at, r.session_id, r.request_id, r.database_id,
       r.blocking_session_id, r.wait_type, s.original_login_name AS login, r.total_elapsed_time,
       s.host_name, s.client_interface_name, s.status AS session_status,
       date_trunc('minute', s.login_time + INTERVAL '30001 milliseconds') AS login_time_min,
       s.program_name,
       date_trunc('minute', r.start_time + INTERVAL '30001 milliseconds') AS start_time_min,
       r.wait_time, r.cpu_time, r.wait_resource, r.status AS request_status, r.user_id,
       r.open_transaction_count, r.percent_complete, r.command,
       replace(replace(t.text, chr(13), ''), chr(10), '') AS request_text, b.rank, b.blocked_count
FROM requests r JOIN t USING (server_name, captured_at, sql_handle)
JOIN sessions s USING (server_name, captured_at, session_id)
JOIN b ON b.server_name = r.server_name AND b.captured_at = r.captured_at
      AND b.session_id = r.session_id AND b.rank <= 10
WHERE r.session_id > 50
