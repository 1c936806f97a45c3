-- Per server, database and day: files sampled and the summed size at each file's first and
-- last sample of the day, with the growth, in MB (2^20 bytes, rounded half up).
WITH f AS (
  SELECT server_name, database_id, file_id, CAST(captured_at AS DATE) AS day,
         arg_min(size_on_disk_bytes, captured_at) AS first_bytes,
         arg_max(size_on_disk_bytes, captured_at) AS last_bytes
  FROM file_stats WHERE size_on_disk_bytes IS NOT NULL
  GROUP BY server_name, database_id, file_id, CAST(captured_at AS DATE)),
d AS (
  SELECT server_name, database_id, day, COUNT(*) AS files,
         CAST(SUM(first_bytes) AS HUGEINT) AS fb, CAST(SUM(last_bytes) AS HUGEINT) AS lb,
         CAST(SUM(last_bytes - first_bytes) AS HUGEINT) AS gb
  FROM f GROUP BY ALL)
SELECT server_name, database_id, day, files,
       CAST(CAST(sign(fb) * ((abs(fb) * 200 + 1048576) // 2097152) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(18, 2)) AS first_mb,
       CAST(CAST(sign(lb) * ((abs(lb) * 200 + 1048576) // 2097152) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(18, 2)) AS last_mb,
       CAST(CAST(sign(gb) * ((abs(gb) * 200 + 1048576) // 2097152) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(18, 2)) AS growth_mb
FROM d
