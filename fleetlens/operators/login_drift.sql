-- Each peer replica's SQL login beside the local login of the same name.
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
      LEFT JOIN cur ll ON ll.server_name = p.server_name AND ll.n = pl.n)
SELECT server_name, peer_server, peer_login, local_login, peer_sid, local_sid, peer_hash, local_hash, peer_disabled, local_disabled, peer_policy, local_policy, peer_expiration, local_expiration, peer_modify_date, local_modify_date, max_peer_modify_date FROM d
