-- One text per server and handle from its latest capture (ties: smallest text).
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY server_name, sql_handle
                                        ORDER BY captured_at DESC, text) AS rn,
                  MIN(captured_at) OVER (PARTITION BY server_name, sql_handle) AS first_seen,
                  MAX(captured_at) OVER (PARTITION BY server_name, sql_handle) AS last_seen
           FROM sql_texts),
c AS (SELECT server_name, sql_handle, COUNT(DISTINCT captured_at) AS captures FROM sql_texts GROUP BY ALL)
SELECT r.server_name, r.sql_handle, dbid, objectid, text, first_seen, last_seen, captures
FROM r JOIN c USING (server_name, sql_handle) WHERE rn = 1
