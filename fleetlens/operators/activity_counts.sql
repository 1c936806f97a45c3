-- Sessions, running sessions and requests per capture listed in servers.
WITH k AS (SELECT DISTINCT server_name, captured_at FROM servers),
s AS (SELECT server_name, captured_at, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'running') AS r
      FROM sessions GROUP BY ALL),
q AS (SELECT server_name, captured_at, COUNT(*) AS n FROM requests GROUP BY ALL)
SELECT k.server_name, k.captured_at, COALESCE(s.n, 0) AS sessions,
       COALESCE(s.r, 0) AS running_sessions, COALESCE(q.n, 0) AS requests
FROM k LEFT JOIN s USING (server_name, captured_at) LEFT JOIN q USING (server_name, captured_at)
