-- Newest hundred backup-and-device rows per server with labels, size and duration.
WITH j AS (
  SELECT s.*, m.family_sequence_number, m.physical_device_name,
         ROW_NUMBER() OVER (PARTITION BY s.server_name ORDER BY s.backup_start_date DESC,
                            s.backup_finish_date, s.backup_set_id, m.family_sequence_number) AS rn,
         CAST((epoch_us(s.backup_finish_date) - epoch_us(s.backup_start_date)) // 1000 AS BIGINT) AS ms
  FROM backup_sets s JOIN backup_media m USING (server_name, media_set_id)
  WHERE s.type IN ('D', 'I', 'L'))
SELECT server_name, database_name, recovery_model, physical_device_name, family_sequence_number,
       backup_set_id, backup_size // 1000000 AS size_mb,
       lpad(CAST((ms % 86400000) // 3600000 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST((ms % 3600000) // 60000 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST((ms % 60000) // 1000 AS VARCHAR), 2, '0') || '.' ||
       lpad(CAST(ms % 1000 AS VARCHAR), 3, '0') AS time_taken,
       ms AS duration_ms, backup_start_date, backup_finish_date,
       CASE type WHEN 'D' THEN 'Full' WHEN 'I' THEN 'Differential' ELSE 'Transaction Log' END
         AS backup_type, is_copy_only
FROM j WHERE rn <= 100
