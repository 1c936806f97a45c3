WITH moments AS (
  SELECT a.server_name, a.captured_at, coalesce(
    max(c.captured_at) FILTER (c.captured_at <= a.captured_at), min(c.captured_at)) AS catalog_at
  FROM activity_exports a LEFT JOIN catalog_exports c USING (server_name) GROUP BY ALL
), l AS (
  SELECT server_name, captured_at, UNNEST(locks, recursive := true) FROM activity_exports
), t AS (
  SELECT server_name, captured_at, UNNEST(transactions, recursive := true) FROM activity_exports
), c AS (
  SELECT server_name, captured_at, UNNEST(connections, recursive := true) FROM activity_exports
), p AS (
  SELECT server_name, captured_at AS catalog_at, UNNEST(partitions, recursive := true) FROM catalog_exports
), o AS (
  SELECT server_name, captured_at AS catalog_at, UNNEST(objects, recursive := true) FROM catalog_exports
), b AS (
  SELECT server_name, captured_at AS catalog_at, UNNEST(databases, recursive := true) FROM catalog_exports
), first_open AS (
  SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY server_name, captured_at, session_id
                                             ORDER BY transaction_begin_time, transaction_id) = 1
), texts AS (
  SELECT server_name, sql_handle, min_by(text, captured_at) AS text FROM sql_texts GROUP BY ALL
), named AS (
  SELECT l.*, m.catalog_at, CASE resource_type WHEN 'OBJECT' THEN l.resource_associated_entity_id
                                              WHEN 'DATABASE' THEN NULL ELSE p.object_id END AS object_id
  FROM l JOIN moments m USING (server_name, captured_at)
  LEFT JOIN p ON p.server_name = l.server_name AND p.catalog_at = m.catalog_at
    AND p.database_id = l.resource_database_id AND p.hobt_id = l.resource_associated_entity_id
)
SELECT n.server_name, n.captured_at, n.request_session_id AS session_id, n.resource_database_id AS database_id,
       b.name AS database_name, n.object_id, o.name AS object_name, n.resource_type, n.resource_description,
       n.request_mode, n.request_status, texts.text AS last_sql, s.login_name, s.host_name, f.transaction_id,
       f.name AS transaction_name, f.transaction_begin_time, f.is_user_transaction, c.auth_scheme
FROM named n
LEFT JOIN o ON o.server_name = n.server_name AND o.catalog_at = n.catalog_at
  AND o.database_id = n.resource_database_id AND o.object_id = n.object_id
LEFT JOIN b ON b.server_name = n.server_name AND b.catalog_at = n.catalog_at AND b.database_id = n.resource_database_id
LEFT JOIN sessions s ON s.server_name = n.server_name AND s.captured_at = n.captured_at AND s.session_id = n.request_session_id
LEFT JOIN first_open f ON f.server_name = n.server_name AND f.captured_at = n.captured_at AND f.session_id = n.request_session_id
LEFT JOIN c ON c.server_name = n.server_name AND c.captured_at = n.captured_at AND c.session_id = n.request_session_id
LEFT JOIN texts ON texts.server_name = n.server_name AND texts.sql_handle = c.most_recent_sql_handle
