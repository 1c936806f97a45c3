-- Latest start and latest finish of full backups per database, each on its own.
SELECT server_name, database_name, MAX(backup_start_date) AS last_backup_start_date,
       MAX(backup_finish_date) AS last_backup_finish_date
FROM backup_sets WHERE type = 'D' GROUP BY server_name, database_name
