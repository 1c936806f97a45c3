-- Sleeping sessions with open transactions at each capture, with whole minutes since their
-- last request started (minute boundaries crossed) and the requests they block.
WITH idle AS (SELECT DISTINCT server_name, captured_at, session_id, login_name, host_name,
                     program_name, login_time, last_request_start_time, open_transaction_count
              FROM sessions WHERE lower(status) = 'sleeping' AND open_transaction_count > 0),
b AS (SELECT server_name, captured_at, blocking_session_id AS session_id, COUNT(*) AS n
      FROM requests WHERE blocking_session_id > 0 GROUP BY ALL)
SELECT i.server_name, i.captured_at, i.session_id, login_name, host_name, program_name,
       login_time, last_request_start_time,
       CAST((epoch_us(date_trunc('minute', i.captured_at))
             - epoch_us(date_trunc('minute', last_request_start_time))) // 60000000 AS BIGINT)
         AS idle_minutes,
       open_transaction_count, CAST(COALESCE(b.n, 0) AS BIGINT) AS blocked_requests
FROM idle i LEFT JOIN b USING (server_name, captured_at, session_id)
