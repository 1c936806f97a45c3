-- Restore steps up to 2026-03-08 12:00:00, one log at a time.
WITH RECURSIVE full_backup AS (
    SELECT * FROM backup_sets WHERE type = 'D' AND NOT is_copy_only AND backup_finish_date <= TIMESTAMP '2026-03-08 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY server_name, database_name
                               ORDER BY backup_finish_date DESC, backup_set_id DESC) = 1
), diff_backup AS (
    SELECT d.* FROM backup_sets d JOIN full_backup f
      ON d.server_name = f.server_name AND d.database_name = f.database_name AND d.database_backup_lsn = f.first_lsn
    WHERE d.type = 'I' AND d.backup_finish_date <= TIMESTAMP '2026-03-08 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY d.server_name, d.database_name
                               ORDER BY d.backup_finish_date DESC, d.backup_set_id DESC) = 1
), base AS (
    SELECT 1 AS step, * FROM full_backup UNION ALL SELECT 2, * FROM diff_backup
), chain AS (
    SELECT server_name, database_name, step, backup_set_id, last_lsn, false AS past
    FROM base QUALIFY row_number() OVER (PARTITION BY server_name, database_name ORDER BY step DESC) = 1
    UNION ALL
    SELECT * FROM (
        SELECT c.server_name, c.database_name, c.step + 1, l.backup_set_id, l.last_lsn,
               l.backup_start_date >= TIMESTAMP '2026-03-08 12:00:00'
        FROM chain c JOIN backup_sets l ON l.server_name = c.server_name AND l.database_name = c.database_name
         AND l.type = 'L' AND l.first_lsn <= c.last_lsn AND l.last_lsn > c.last_lsn
        WHERE NOT c.past
        QUALIFY row_number() OVER (PARTITION BY c.server_name, c.database_name
                                   ORDER BY l.last_lsn DESC, l.backup_set_id DESC) = 1)
), steps AS (
    SELECT server_name, database_name, step, backup_set_id, past FROM chain
    UNION SELECT server_name, database_name, step, backup_set_id, false FROM base
)
SELECT s.server_name, s.database_name, s.step, s.backup_set_id, b.type, b.backup_start_date, b.backup_finish_date,
       coalesce((SELECT list(physical_device_name ORDER BY family_sequence_number)
                 FROM (SELECT DISTINCT server_name, media_set_id, family_sequence_number, physical_device_name FROM backup_media) m
                 WHERE m.server_name = b.server_name AND m.media_set_id = b.media_set_id), []) AS devices,
       bool_or(s.past) OVER (PARTITION BY s.server_name, s.database_name) AS reaches_target
FROM steps s JOIN backup_sets b USING (backup_set_id)
