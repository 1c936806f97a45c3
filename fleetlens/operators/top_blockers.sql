-- Per capture, the ten user sessions blocking the most requests (ties: lower id).
WITH c AS (SELECT server_name, captured_at, blocking_session_id AS session_id, COUNT(*) AS blocked_count
           FROM requests WHERE blocking_session_id > 50 GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY server_name, captured_at
                                   ORDER BY blocked_count DESC, session_id) AS rank FROM c)
SELECT server_name, captured_at, CAST(rank AS INTEGER) AS rank, session_id, blocked_count
FROM r WHERE rank <= 10
