-- Per user-database file: I/O between its samples in force at the midpoint and at the end of
-- the user databases' history, worst combined latency first.
WITH fs AS (SELECT DISTINCT * FROM file_stats WHERE database_id >= 5),
m AS (SELECT MAX(captured_at) AS a,
             make_timestamp(epoch_us(MIN(captured_at))
                            + (epoch_us(MAX(captured_at)) - epoch_us(MIN(captured_at))) // 2) AS b
      FROM fs),
pick AS (SELECT f.server_name, f.database_id, f.file_id,
                arg_max(f, f.captured_at) FILTER (WHERE f.captured_at <= m.b) AS bf,
                arg_max(f, f.captured_at) AS af
         FROM fs f, m WHERE f.captured_at <= m.a GROUP BY ALL),
d AS (SELECT server_name, database_id, file_id,
             af.size_on_disk_bytes - bf.size_on_disk_bytes AS size_change_bytes,
             af.num_of_reads - bf.num_of_reads AS reads, af.num_of_writes - bf.num_of_writes AS writes,
             af.num_of_bytes_read - bf.num_of_bytes_read AS br,
             af.num_of_bytes_written - bf.num_of_bytes_written AS bw,
             af.sample_ms - bf.sample_ms AS elapsed_ms,
             af.io_stall_read_ms - bf.io_stall_read_ms AS sr,
             af.io_stall_write_ms - bf.io_stall_write_ms AS sw, af.io_stall - bf.io_stall AS st
      FROM pick WHERE bf IS NOT NULL AND bf.captured_at <> af.captured_at),
mf AS (SELECT server_name, database_id, file_id, arg_max(physical_name, captured_at) AS physical_name,
              arg_max(type, captured_at) AS type FROM master_files GROUP BY ALL)
SELECT d.server_name, d.database_id, d.file_id, mf.physical_name, mf.type, size_change_bytes,
       reads, writes,
       CAST(CAST((br * 200 + 1048576) // 2097152 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) AS read_mb,
       CAST(CAST((bw * 200 + 1048576) // 2097152 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) AS write_mb,
       elapsed_ms,
       CASE WHEN reads = 0 THEN 0 ELSE sr // reads END AS read_latency_ms,
       CASE WHEN writes = 0 THEN 0 ELSE sw // writes END AS write_latency_ms,
       CASE WHEN reads + writes = 0 THEN 0 ELSE st // (reads + writes) END AS latency_ms
FROM d LEFT JOIN mf USING (server_name, database_id, file_id)
WHERE reads + writes + st <> 0
