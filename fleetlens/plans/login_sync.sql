-- The whole login synchronisation plan: password (1), state (2) and create (3) actions,
-- numbered per server by step, then login in code-point order.
WITH plan AS (
SELECT server_name, 1 AS step, login, source_peer, statement FROM (
WITH lat AS (SELECT server_name, MAX(captured_at) AS c FROM sql_logins GROUP BY server_name),
cur AS (SELECT l.*, lower(rtrim(l.name)) AS n FROM sql_logins l
        JOIN lat ON l.server_name = lat.server_name AND l.captured_at = lat.c
        WHERE l.type = 'S' AND NOT starts_with(l.name, '##')
          AND lower(rtrim(l.name)) NOT IN ('sa', 'zabbix_mssql', 'sqldbatest', 'sqldba', 'loginssync')),
srv AS (SELECT server_name, arg_max(availability_group, captured_at) AS g FROM servers GROUP BY server_name),
peers AS (SELECT a.server_name, b.server_name AS peer FROM srv a
          JOIN srv b ON a.g = b.g AND a.server_name <> b.server_name WHERE a.g IS NOT NULL),
d AS (SELECT p.server_name, p.peer AS peer_server, pl.name AS peer_login, ll.name AS local_login,
             '0x' || lower(hex(pl.sid)) AS peer_sid, '0x' || lower(hex(ll.sid)) AS local_sid,
             '0x' || lower(hex(pl.password_hash)) AS peer_hash,
             '0x' || lower(hex(ll.password_hash)) AS local_hash,
             pl.is_disabled AS peer_disabled, ll.is_disabled AS local_disabled,
             pl.is_policy_checked AS peer_policy, ll.is_policy_checked AS local_policy,
             pl.is_expiration_checked AS peer_expiration, ll.is_expiration_checked AS local_expiration,
             pl.modify_date AS peer_modify_date, ll.modify_date AS local_modify_date,
             MAX(pl.modify_date) OVER (PARTITION BY p.server_name, pl.n) AS max_peer_modify_date,
             pl.n AS n
      FROM peers p JOIN cur pl ON pl.server_name = p.peer
      LEFT JOIN cur ll ON ll.server_name = p.server_name AND ll.n = pl.n),
src AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY server_name, n
                                     ORDER BY peer_modify_date DESC, peer_server) AS rn
        FROM d WHERE local_login IS NOT NULL)
SELECT server_name, local_login AS login, peer_server AS source_peer, peer_hash, peer_policy,
       peer_expiration, peer_modify_date,
       'ALTER LOGIN [' || replace(local_login, ']', ']]') || '] WITH CHECK_EXPIRATION = OFF, CHECK_POLICY = OFF; '
       || 'ALTER LOGIN [' || replace(local_login, ']', ']]') || '] WITH PASSWORD = ' || peer_hash || ' HASHED; '
       || 'ALTER LOGIN [' || replace(local_login, ']', ']]') || '] WITH CHECK_EXPIRATION = ' || CASE WHEN peer_expiration THEN 'ON' ELSE 'OFF' END
       || ', CHECK_POLICY = ' || CASE WHEN peer_policy THEN 'ON' ELSE 'OFF' END || ';' AS statement
FROM src WHERE rn = 1 AND local_modify_date < peer_modify_date
  AND (COALESCE(peer_hash <> local_hash, FALSE) OR COALESCE(peer_policy <> local_policy, FALSE)
       OR COALESCE(peer_expiration <> local_expiration, FALSE))
)
UNION ALL
SELECT server_name, 2 AS step, login, source_peer, statement FROM (
WITH lat AS (SELECT server_name, MAX(captured_at) AS c FROM sql_logins GROUP BY server_name),
cur AS (SELECT l.*, lower(rtrim(l.name)) AS n FROM sql_logins l
        JOIN lat ON l.server_name = lat.server_name AND l.captured_at = lat.c
        WHERE l.type = 'S' AND NOT starts_with(l.name, '##')
          AND lower(rtrim(l.name)) NOT IN ('sa', 'zabbix_mssql', 'sqldbatest', 'sqldba', 'loginssync')),
srv AS (SELECT server_name, arg_max(availability_group, captured_at) AS g FROM servers GROUP BY server_name),
peers AS (SELECT a.server_name, b.server_name AS peer FROM srv a
          JOIN srv b ON a.g = b.g AND a.server_name <> b.server_name WHERE a.g IS NOT NULL),
d AS (SELECT p.server_name, p.peer AS peer_server, pl.name AS peer_login, ll.name AS local_login,
             '0x' || lower(hex(pl.sid)) AS peer_sid, '0x' || lower(hex(ll.sid)) AS local_sid,
             '0x' || lower(hex(pl.password_hash)) AS peer_hash,
             '0x' || lower(hex(ll.password_hash)) AS local_hash,
             pl.is_disabled AS peer_disabled, ll.is_disabled AS local_disabled,
             pl.is_policy_checked AS peer_policy, ll.is_policy_checked AS local_policy,
             pl.is_expiration_checked AS peer_expiration, ll.is_expiration_checked AS local_expiration,
             pl.modify_date AS peer_modify_date, ll.modify_date AS local_modify_date,
             MAX(pl.modify_date) OVER (PARTITION BY p.server_name, pl.n) AS max_peer_modify_date,
             pl.n AS n
      FROM peers p JOIN cur pl ON pl.server_name = p.peer
      LEFT JOIN cur ll ON ll.server_name = p.server_name AND ll.n = pl.n),
src AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY server_name, n
                                     ORDER BY peer_modify_date DESC, peer_server) AS rn
        FROM d WHERE local_login IS NOT NULL)
SELECT server_name, local_login AS login, peer_server AS source_peer, peer_disabled AS disable,
       'ALTER LOGIN [' || replace(local_login, ']', ']]') || '] '
       || CASE WHEN peer_disabled THEN 'DISABLE' ELSE 'ENABLE' END || ';' AS statement
FROM src WHERE rn = 1 AND local_modify_date < peer_modify_date
  AND COALESCE(peer_disabled <> local_disabled, FALSE)
)
UNION ALL
SELECT server_name, 3 AS step, login, source_peer, statement FROM (
WITH lat AS (SELECT server_name, MAX(captured_at) AS c FROM sql_logins GROUP BY server_name),
cur AS (SELECT l.*, lower(rtrim(l.name)) AS n FROM sql_logins l
        JOIN lat ON l.server_name = lat.server_name AND l.captured_at = lat.c
        WHERE l.type = 'S' AND NOT starts_with(l.name, '##')
          AND lower(rtrim(l.name)) NOT IN ('sa', 'zabbix_mssql', 'sqldbatest', 'sqldba', 'loginssync')),
srv AS (SELECT server_name, arg_max(availability_group, captured_at) AS g FROM servers GROUP BY server_name),
peers AS (SELECT a.server_name, b.server_name AS peer FROM srv a
          JOIN srv b ON a.g = b.g AND a.server_name <> b.server_name WHERE a.g IS NOT NULL),
d AS (SELECT p.server_name, p.peer AS peer_server, pl.name AS peer_login, ll.name AS local_login,
             '0x' || lower(hex(pl.sid)) AS peer_sid, '0x' || lower(hex(ll.sid)) AS local_sid,
             '0x' || lower(hex(pl.password_hash)) AS peer_hash,
             '0x' || lower(hex(ll.password_hash)) AS local_hash,
             pl.is_disabled AS peer_disabled, ll.is_disabled AS local_disabled,
             pl.is_policy_checked AS peer_policy, ll.is_policy_checked AS local_policy,
             pl.is_expiration_checked AS peer_expiration, ll.is_expiration_checked AS local_expiration,
             pl.modify_date AS peer_modify_date, ll.modify_date AS local_modify_date,
             MAX(pl.modify_date) OVER (PARTITION BY p.server_name, pl.n) AS max_peer_modify_date,
             pl.n AS n
      FROM peers p JOIN cur pl ON pl.server_name = p.peer
      LEFT JOIN cur ll ON ll.server_name = p.server_name AND ll.n = pl.n),
src AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY server_name, n
                                     ORDER BY peer_modify_date DESC, peer_server) AS rn
        FROM d WHERE local_login IS NULL)
SELECT server_name, peer_login AS login, peer_server AS source_peer, peer_sid,
       'CREATE LOGIN [' || replace(peer_login, ']', ']]') || '] WITH PASSWORD = ' || peer_hash || ' HASHED, SID = '
       || peer_sid || ', DEFAULT_DATABASE = [master], DEFAULT_LANGUAGE = [us_english], CHECK_EXPIRATION = '
       || CASE WHEN peer_expiration THEN 'ON' ELSE 'OFF' END || ', CHECK_POLICY = ' || CASE WHEN peer_policy THEN 'ON' ELSE 'OFF' END || ';' AS statement
FROM src WHERE rn = 1
)
)
SELECT server_name, CAST(ROW_NUMBER() OVER (PARTITION BY server_name ORDER BY step, CAST(login AS BLOB)) AS INTEGER) AS seq,
       step, login, source_peer, statement FROM plan
