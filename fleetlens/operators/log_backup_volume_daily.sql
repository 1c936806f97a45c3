-- Per database and day: regular log backups, total MB (2^20 bytes, half up) and the longest
-- gap in whole minutes since the previous log backup of the database.
WITH l AS (
  SELECT server_name, database_name, backup_start_date, CAST(backup_size AS HUGEINT) AS sz,
         LAG(backup_start_date) OVER (PARTITION BY server_name, database_name
                                      ORDER BY backup_start_date, backup_set_id) AS prev
  FROM backup_sets WHERE type = 'L' AND NOT is_copy_only),
d AS (
  SELECT server_name, database_name, CAST(backup_start_date AS DATE) AS day,
         COUNT(*) AS log_backups, SUM(sz) AS b,
         MAX((epoch_us(backup_start_date) - epoch_us(prev)) // 60000000) AS gap
  FROM l GROUP BY ALL)
SELECT server_name, database_name, day, log_backups,
       CAST(CAST(sign(b) * ((abs(b) * 200 + 1048576) // 2097152) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(18, 2)) AS log_mb,
       CAST(gap AS BIGINT) AS max_gap_minutes
FROM d
