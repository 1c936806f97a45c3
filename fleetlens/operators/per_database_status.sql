-- Per user database and catalogue capture: file-stats rows accepted, or how many were rejected.
WITH dbs AS (SELECT DISTINCT server_name, captured_at, database_id FROM master_files
             WHERE database_id >= 5),
known AS (SELECT DISTINCT server_name, captured_at, database_id, file_id, TRUE AS k
          FROM master_files WHERE database_id >= 5),
r AS (SELECT f.server_name, f.captured_at, f.database_id,
             (f.sample_ms IS NULL OR f.num_of_reads IS NULL OR f.num_of_writes IS NULL
              OR f.num_of_bytes_read IS NULL OR f.num_of_bytes_written IS NULL OR k.k IS NULL) AS bad
      FROM file_stats f LEFT JOIN known k USING (server_name, captured_at, database_id, file_id)),
c AS (SELECT server_name, captured_at, database_id, COUNT(*) FILTER (WHERE bad) AS nbad,
             COUNT(*) FILTER (WHERE NOT bad) AS ngood FROM r GROUP BY ALL)
SELECT d.server_name, d.captured_at, d.database_id, COALESCE(c.ngood, 0) AS rows,
       CASE WHEN COALESCE(c.nbad, 0) = 0 THEN 'OK' ELSE 'rejected: ' || CAST(c.nbad AS VARCHAR) END
         AS status
FROM dbs d LEFT JOIN c USING (server_name, captured_at, database_id)
