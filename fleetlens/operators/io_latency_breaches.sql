-- Files whose whole-history latency (ratio of sums) exceeds 2 ms log writes or 5 ms data I/O.
WITH s AS (SELECT DISTINCT server_name, database_id, file_id, captured_at, num_of_reads,
                  num_of_writes, num_of_bytes_read, num_of_bytes_written, io_stall_read_ms,
                  io_stall_write_ms, io_stall FROM file_stats),
l AS (SELECT *, LAG(captured_at) OVER w AS p_at, LAG(num_of_reads) OVER w AS p_r,
             LAG(num_of_writes) OVER w AS p_w, LAG(num_of_bytes_read) OVER w AS p_br,
             LAG(num_of_bytes_written) OVER w AS p_bw, LAG(io_stall_read_ms) OVER w AS p_sr,
             LAG(io_stall_write_ms) OVER w AS p_sw, LAG(io_stall) OVER w AS p_s
      FROM s WINDOW w AS (PARTITION BY server_name, database_id, file_id ORDER BY captured_at)),
d AS (SELECT server_name, database_id, file_id, num_of_reads - p_r AS r, num_of_writes - p_w AS w,
             io_stall_read_ms - p_sr AS sr, io_stall_write_ms - p_sw AS sw
      FROM l WHERE p_at IS NOT NULL AND num_of_reads >= p_r AND num_of_writes >= p_w
        AND num_of_bytes_read >= p_br AND num_of_bytes_written >= p_bw
        AND io_stall_read_ms >= p_sr AND io_stall_write_ms >= p_sw AND io_stall >= p_s),
f AS (SELECT server_name, database_id, file_id, COUNT(*) AS intervals,
             CAST(CASE WHEN SUM(r) = 0 THEN 0 ELSE SUM(sr) // SUM(r) END AS BIGINT) AS rl,
             CAST(CASE WHEN SUM(w) = 0 THEN 0 ELSE SUM(sw) // SUM(w) END AS BIGINT) AS wl
      FROM d GROUP BY ALL),
m AS (SELECT server_name, database_id, file_id, arg_max(type, captured_at) AS type
      FROM master_files GROUP BY ALL),
b AS (SELECT f.*, m.type,
             CASE WHEN m.type = 1 AND wl > 2 THEN 'log_write'
                  WHEN m.type = 0 AND rl > 5 AND wl > 5 THEN 'data_read_write'
                  WHEN m.type = 0 AND rl > 5 THEN 'data_read'
                  WHEN m.type = 0 AND wl > 5 THEN 'data_write' END AS breach
      FROM f JOIN m USING (server_name, database_id, file_id))
SELECT server_name, database_id, file_id, type, intervals, rl AS read_latency_ms,
       wl AS write_latency_ms, breach
FROM b WHERE breach IS NOT NULL
