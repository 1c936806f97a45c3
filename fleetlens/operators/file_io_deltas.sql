-- Per-file counter deltas between consecutive distinct samples; falls drop the interval.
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
      FROM master_files GROUP BY ALL)
SELECT l.server_name, l.database_id, l.file_id, l.captured_at,
       date_trunc('minute', l.captured_at) AS minute, date_trunc('minute', p_at) AS prev_minute,
       CAST(epoch(date_trunc('minute', l.captured_at)) - epoch(date_trunc('minute', p_at)) AS BIGINT)
         AS interval_s,
       f.drive, num_of_reads - p_r AS reads, num_of_writes - p_w AS writes,
       num_of_bytes_read - p_br AS bytes_read, num_of_bytes_written - p_bw AS bytes_written,
       io_stall_read_ms - p_sr AS stall_read_ms, io_stall_write_ms - p_sw AS stall_write_ms,
       io_stall - p_s AS stall_ms
FROM l LEFT JOIN f USING (server_name, database_id, file_id)
WHERE p_at IS NOT NULL AND num_of_reads >= p_r AND num_of_writes >= p_w
  AND num_of_bytes_read >= p_br AND num_of_bytes_written >= p_bw
  AND io_stall_read_ms >= p_sr AND io_stall_write_ms >= p_sw AND io_stall >= p_s
