-- Drive minute figures from per-file deltas: ratios of sums, half-up MB, truncated latency.
WITH s AS (SELECT DISTINCT server_name, database_id, file_id, captured_at, num_of_reads,
                  num_of_writes, num_of_bytes_read, num_of_bytes_written, io_stall_read_ms,
                  io_stall_write_ms, io_stall FROM file_stats),
l AS (SELECT *, LAG(captured_at) OVER w AS p_at, LAG(num_of_reads) OVER w AS p_r,
             LAG(num_of_writes) OVER w AS p_w, LAG(num_of_bytes_read) OVER w AS p_br,
             LAG(num_of_bytes_written) OVER w AS p_bw, LAG(io_stall_read_ms) OVER w AS p_sr,
             LAG(io_stall_write_ms) OVER w AS p_sw, LAG(io_stall) OVER w AS p_s
      FROM s WINDOW w AS (PARTITION BY server_name, database_id, file_id ORDER BY captured_at)),
f AS (SELECT server_name, database_id, file_id,
             arg_max(upper(substr(physical_name, 1, 1)), captured_at) AS drive
      FROM master_files GROUP BY ALL),
d AS (SELECT l.server_name, f.drive, date_trunc('minute', l.captured_at) AS minute,
             CAST(epoch(date_trunc('minute', l.captured_at)) - epoch(date_trunc('minute', p_at)) AS BIGINT) AS iv,
             num_of_reads - p_r AS r, num_of_writes - p_w AS w, num_of_bytes_read - p_br AS br,
             num_of_bytes_written - p_bw AS bw, io_stall_read_ms - p_sr AS sr,
             io_stall_write_ms - p_sw AS sw, io_stall - p_s AS st
      FROM l JOIN f USING (server_name, database_id, file_id)
      WHERE p_at IS NOT NULL AND num_of_reads >= p_r AND num_of_writes >= p_w
        AND num_of_bytes_read >= p_br AND num_of_bytes_written >= p_bw
        AND io_stall_read_ms >= p_sr AND io_stall_write_ms >= p_sw AND io_stall >= p_s
        AND f.drive IS NOT NULL),
g AS (SELECT server_name, drive, minute, MAX(iv) AS interval_s, SUM(r) AS reads, SUM(w) AS writes,
             SUM(br) AS br, SUM(bw) AS bw, SUM(sr) AS sr, SUM(sw) AS sw, SUM(st) AS st
      FROM d GROUP BY ALL)
SELECT server_name, drive, minute, interval_s, CAST(reads AS BIGINT) AS reads,
       CAST(writes AS BIGINT) AS writes,
       CAST(CAST((br * 200 + 1048576) // 2097152 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) AS read_mb,
       CAST(CAST((bw * 200 + 1048576) // 2097152 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) AS write_mb,
       CAST(CAST((br * 200 + 1048576 * interval_s) // (2097152 * interval_s) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(12, 2)) AS read_mb_per_s,
       CAST(CAST((bw * 200 + 1048576 * interval_s) // (2097152 * interval_s) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(12, 2)) AS write_mb_per_s,
       CAST(CASE WHEN reads = 0 THEN 0 ELSE sr // reads END AS BIGINT) AS read_latency_ms,
       CAST(CASE WHEN writes = 0 THEN 0 ELSE sw // writes END AS BIGINT) AS write_latency_ms,
       CAST(CASE WHEN reads + writes = 0 THEN 0 ELSE st // (reads + writes) END AS BIGINT) AS latency_ms
FROM g
