-- Every session with its newest request (highest request id) and that request's text.
WITH t AS (SELECT DISTINCT ON (server_name, captured_at, sql_handle) server_name, captured_at,
                  sql_handle, text FROM sql_texts),
r AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY server_name, captured_at, session_id
                                                  ORDER BY request_id DESC) AS rn FROM requests)
      WHERE rn = 1)
SELECT s.server_name, s.captured_at, s.session_id, s.login_name, s.host_name, s.program_name,
       s.status, s.login_time, s.is_user_process, r.request_id, r.command,
       r.status AS request_status, r.blocking_session_id, t.text
FROM sessions s LEFT JOIN r USING (server_name, captured_at, session_id)
LEFT JOIN t ON t.server_name = s.server_name AND t.captured_at = s.captured_at
           AND t.sql_handle = r.sql_handle
