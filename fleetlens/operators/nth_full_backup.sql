-- The full backup one place back among FULL-recovery, not copy-only full backups.
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY server_name, database_name
                                        ORDER BY backup_start_date DESC, backup_set_id DESC) AS rn
           FROM backup_sets WHERE type = 'D' AND recovery_model = 'FULL' AND NOT is_copy_only)
SELECT server_name, database_name, backup_set_id, backup_start_date AS full_backup_start_date,
       backup_finish_date AS full_backup_finish_date, first_lsn AS full_backup_first_lsn,
       last_lsn AS full_backup_last_lsn
FROM r WHERE rn = 2
