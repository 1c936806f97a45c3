-- Regular backups that started longer after the previous one of the same kind and database
-- than the kind's limit (full 1500, differential 720, log 60 minutes).
WITH b AS (
  SELECT server_name, database_name, type, backup_set_id, backup_start_date,
         LAG(backup_set_id) OVER w AS prev_backup_set_id,
         LAG(backup_start_date) OVER w AS prev_backup_start_date
  FROM backup_sets WHERE type IN ('D', 'I', 'L') AND NOT is_copy_only
  WINDOW w AS (PARTITION BY server_name, database_name, type
               ORDER BY backup_start_date, backup_set_id)),
g AS (
  SELECT *, (epoch_us(backup_start_date) - epoch_us(prev_backup_start_date)) // 60000000
              AS gap_minutes,
         CASE type WHEN 'D' THEN 1500 WHEN 'I' THEN 720 WHEN 'L' THEN 60 END AS limit_minutes
  FROM b)
SELECT server_name, database_name,
       CASE type WHEN 'D' THEN 'Full' WHEN 'I' THEN 'Differential' WHEN 'L' THEN 'Transaction Log'
       END AS backup_type,
       prev_backup_set_id, backup_set_id, prev_backup_start_date, backup_start_date,
       CAST(gap_minutes AS BIGINT) AS gap_minutes, limit_minutes
FROM g WHERE gap_minutes > limit_minutes
