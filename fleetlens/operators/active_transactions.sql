WITH t AS (
  SELECT server_name, captured_at, UNNEST(transactions, recursive := true) FROM activity_exports
), d AS (
  SELECT server_name, captured_at, UNNEST(database_transactions, recursive := true) FROM activity_exports
), names AS (
  SELECT server_name, captured_at, UNNEST(databases, recursive := true) FROM catalog_exports
)
SELECT t.server_name, t.captured_at, t.transaction_id, d.database_id,
       -- The newest catalog at or before the capture, or else the first one.
       (SELECT name FROM names n WHERE n.server_name = t.server_name AND n.database_id = d.database_id
          AND n.captured_at = coalesce(
            (SELECT max(captured_at) FROM catalog_exports c WHERE c.server_name = t.server_name AND c.captured_at <= t.captured_at),
            (SELECT min(captured_at) FROM catalog_exports c WHERE c.server_name = t.server_name))) AS database_name,
       t.session_id, s.login_name, s.host_name, s.program_name, t.name AS transaction_name, t.transaction_begin_time,
       date_diff('minute', t.transaction_begin_time, t.captured_at) AS duration_minutes,
       ['Read/write', 'Read-only', 'System', 'Distributed'][t.transaction_type] AS transaction_type,
       ['Not initialized', 'Initialized, not started', 'Active', 'Ended', 'Commit initiated',
        'Prepared, awaiting resolution', 'Committed', 'Rolling back', 'Rolled back'][t.transaction_state + 1] AS transaction_state,
       t.is_user_transaction
FROM t JOIN d USING (server_name, captured_at, transaction_id)
LEFT JOIN sessions s ON s.server_name = t.server_name AND s.captured_at = t.captured_at AND s.session_id = t.session_id
