-- Per server, day and login (user sessions only): distinct sessions (id with login time),
-- most sessions in one capture, distinct hosts and programs, first and last capture seen.
WITH u AS (SELECT *, CAST(captured_at AS DATE) AS day FROM sessions WHERE is_user_process),
d AS (SELECT server_name, day, login_name,
             COUNT(DISTINCT (session_id, login_time)) FILTER (
               WHERE session_id IS NOT NULL AND login_time IS NOT NULL) AS sessions,
             COUNT(DISTINCT host_name) AS hosts, COUNT(DISTINCT program_name) AS programs,
             MIN(captured_at) AS first_seen, MAX(captured_at) AS last_seen
      FROM u GROUP BY ALL),
c AS (SELECT server_name, day, login_name, MAX(n) AS max_concurrent
      FROM (SELECT server_name, day, captured_at, login_name, COUNT(DISTINCT session_id) AS n
            FROM u GROUP BY ALL) GROUP BY ALL)
SELECT server_name, day, d.login_name, sessions, max_concurrent, hosts, programs, first_seen,
       last_seen
FROM d JOIN c USING (server_name, day)
WHERE d.login_name IS NOT DISTINCT FROM c.login_name
