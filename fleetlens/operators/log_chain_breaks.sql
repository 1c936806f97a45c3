-- Log backups whose first LSN differs from the previous log backup's last LSN.
WITH l AS (SELECT server_name, database_name, backup_set_id, backup_start_date, first_lsn,
                  LAG(backup_set_id) OVER w AS prev_backup_set_id, LAG(last_lsn) OVER w AS prev_last_lsn
           FROM backup_sets WHERE type = 'L' AND NOT is_copy_only
           WINDOW w AS (PARTITION BY server_name, database_name ORDER BY backup_start_date, backup_set_id))
SELECT server_name, database_name, backup_set_id, prev_backup_set_id, backup_start_date,
       prev_last_lsn, first_lsn, CAST(first_lsn - prev_last_lsn AS DECIMAL(26, 0)) AS gap
FROM l WHERE prev_last_lsn IS NOT NULL AND first_lsn <> prev_last_lsn
