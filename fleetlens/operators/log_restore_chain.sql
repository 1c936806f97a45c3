-- Log backups after the second-newest FULL-recovery full backup, with restore statements.
WITH b AS (SELECT server_name, database_name, backup_start_date AS b_start, last_lsn AS b_lsn
           FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY server_name, database_name
                                               ORDER BY backup_start_date DESC, backup_set_id DESC) rn
                 FROM backup_sets WHERE type = 'D' AND recovery_model = 'FULL' AND NOT is_copy_only)
           WHERE rn = 2),
d AS (SELECT server_name, media_set_id,
             string_agg('DISK = N''' || replace(physical_device_name, '''', '''''') || '''', ', '
                        ORDER BY family_sequence_number) AS devices
      FROM backup_media GROUP BY ALL),
l AS (SELECT s.*, ROW_NUMBER() OVER (PARTITION BY s.server_name, s.database_name
                                     ORDER BY s.backup_start_date, s.backup_set_id) AS seq
      FROM backup_sets s JOIN b USING (server_name, database_name)
      WHERE s.type = 'L' AND s.recovery_model = 'FULL' AND s.backup_start_date > b.b_start
        AND s.last_lsn > b.b_lsn)
SELECT l.server_name, l.database_name, CAST(seq AS INTEGER) AS seq, backup_set_id,
       backup_start_date AS log_backup_start_date, backup_finish_date AS log_backup_finish_date,
       'RESTORE LOG [' || replace(database_name, ']', ']]') || '] FROM ' || d.devices
         || ' WITH NORECOVERY, STATS = 5' AS restore_statement,
       backup_size // 1000000 AS size_mb,
       CAST((epoch_us(backup_finish_date) - epoch_us(backup_start_date)) // 1000 AS BIGINT) AS duration_ms,
       is_copy_only, CAST(first_lsn AS VARCHAR) AS first_lsn, CAST(last_lsn AS VARCHAR) AS last_lsn
FROM l LEFT JOIN d USING (server_name, media_set_id)
