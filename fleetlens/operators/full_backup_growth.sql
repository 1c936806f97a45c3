-- Each regular full backup beside the previous one of its database: MB (2^20 bytes) and
-- percentages rounded half up from exact integers, duration and throughput.
WITH f AS (
  SELECT server_name, database_name, backup_set_id, backup_start_date,
         CAST(backup_size AS HUGEINT) AS sz,
         CAST(LAG(backup_size) OVER (PARTITION BY server_name, database_name
                                     ORDER BY backup_start_date, backup_set_id) AS HUGEINT) AS prev,
         CAST(trunc((epoch_us(backup_finish_date) - epoch_us(backup_start_date)) / 1000) AS BIGINT)
           AS duration_ms
  FROM backup_sets WHERE type = 'D' AND NOT is_copy_only),
r AS (SELECT *, sz - prev AS g FROM f)
SELECT server_name, database_name, backup_set_id, backup_start_date,
       CAST(CAST((sz * 200 + 1048576) // 2097152 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2))
         AS size_mb,
       CAST(CAST(sign(g) * ((abs(g) * 200 + 1048576) // 2097152) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(18, 2)) AS growth_mb,
       CASE WHEN prev != 0 THEN
         CAST(CAST(sign(g) * sign(prev) * ((abs(g) * 100 * 200 + abs(prev)) // (2 * abs(prev)))
                   AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) END AS growth_pct,
       duration_ms,
       CASE WHEN duration_ms != 0 THEN
         CAST(CAST(sign(sz) * sign(duration_ms) * ((abs(sz) * 1000 * 200 + abs(duration_ms) * 1048576)
                   // (2 * abs(duration_ms) * 1048576)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2))
       END AS mb_per_s
FROM r
