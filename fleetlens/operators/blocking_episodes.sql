-- Runs of consecutive captures (numbered per server) in which a session, with its earliest
-- login time, blocked at least one request.
WITH b AS (
  SELECT server_name, captured_at, blocking_session_id, COUNT(*) AS blocked,
         MAX(wait_time) AS max_wait
  FROM requests WHERE blocking_session_id > 0 AND blocking_session_id != session_id
  GROUP BY ALL),
c AS (
  SELECT server_name, captured_at,
         ROW_NUMBER() OVER (PARTITION BY server_name ORDER BY captured_at) AS no
  FROM (SELECT server_name, captured_at FROM servers
        UNION SELECT server_name, captured_at FROM requests)),
l AS (
  SELECT server_name, captured_at, session_id AS blocking_session_id, MIN(login_time) AS login_time
  FROM sessions GROUP BY ALL),
r AS (
  SELECT b.*, l.login_time, c.no,
         c.no - ROW_NUMBER() OVER (PARTITION BY b.server_name, b.blocking_session_id, l.login_time
                                   ORDER BY c.no) AS run
  FROM b JOIN c USING (server_name, captured_at)
  LEFT JOIN l USING (server_name, captured_at, blocking_session_id))
SELECT server_name, blocking_session_id, login_time, MIN(captured_at) AS first_captured_at,
       MAX(captured_at) AS last_captured_at, COUNT(*) AS captures,
       MAX(blocked) AS max_blocked_requests, MAX(max_wait) AS max_wait_ms
FROM r GROUP BY server_name, blocking_session_id, login_time, run
