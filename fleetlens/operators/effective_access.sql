-- Roles of each login, following every chain of memberships that meets no role twice.
WITH RECURSIVE latest AS (
    SELECT * FROM catalog_exports WHERE len(server_principals) > 0
    QUALIFY row_number() OVER (PARTITION BY server_name ORDER BY captured_at DESC) = 1
), principals AS (
    SELECT server_name, 0 AS db, unnest(server_principals, recursive := true) FROM latest
), users AS (
    SELECT server_name, unnest(db_principals, recursive := true) FROM latest
), memberships AS (
    SELECT server_name, 0 AS db, m.member_principal_id AS member, m.role_principal_id AS role
    FROM (SELECT server_name, unnest(server_role_members) AS m FROM latest)
    UNION SELECT server_name, m.database_id, m.member_principal_id, m.role_principal_id
    FROM (SELECT server_name, unnest(db_role_members) AS m FROM latest)
), roles AS (
    SELECT server_name, db, principal_id, name FROM principals WHERE type = 'R'
    UNION ALL SELECT server_name, database_id, principal_id, name FROM users WHERE type = 'R'
), walk AS (
    SELECT server_name, db, principal_id AS login_id, name AS login, principal_id AS at, [] :: BIGINT[] AS path
    FROM principals WHERE type IN ('S', 'U', 'G')
    UNION ALL
    SELECT u.server_name, u.database_id, p.principal_id, p.name, u.principal_id, []
    FROM users u JOIN principals p ON u.server_name = p.server_name AND u.sid = p.sid
    WHERE u.type <> 'R' AND p.type IN ('S', 'U', 'G')
    UNION ALL
    SELECT w.server_name, w.db, w.login_id, w.login, m.role, list_append(w.path, m.role)
    FROM walk w JOIN memberships m ON w.server_name = m.server_name AND w.db = m.db AND w.at = m.member
    WHERE NOT list_contains(w.path, m.role)
)
SELECT w.server_name, w.login_id, w.login, nullif(w.db, 0) AS database_id, w.at AS role_id, r.name AS role_name,
       min(len(w.path)) AS depth
FROM walk w JOIN roles r ON w.server_name = r.server_name AND w.db = r.db AND w.at = r.principal_id
WHERE len(w.path) > 0
GROUP BY ALL
