-- Ordered pairs of distinct servers whose latest capture names the same group.
WITH l AS (SELECT server_name, arg_max(availability_group, captured_at) AS g
           FROM servers GROUP BY server_name)
SELECT a.server_name, a.g AS availability_group, b.server_name AS peer_name
FROM l a JOIN l b ON a.g = b.g AND a.server_name <> b.server_name
WHERE a.g IS NOT NULL
