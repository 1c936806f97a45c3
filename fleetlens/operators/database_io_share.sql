-- Per server, day and database: I/O from per-file deltas, with the database's share of the
-- server's stall and bytes that day, rounded half up from exact integers.
WITH s AS (SELECT DISTINCT server_name, database_id, file_id, captured_at, num_of_reads,
                  num_of_writes, num_of_bytes_read, num_of_bytes_written, io_stall_read_ms,
                  io_stall_write_ms, io_stall FROM file_stats),
l AS (SELECT *, LAG(captured_at) OVER w AS p_at, LAG(num_of_reads) OVER w AS p_r,
             LAG(num_of_writes) OVER w AS p_w, LAG(num_of_bytes_read) OVER w AS p_br,
             LAG(num_of_bytes_written) OVER w AS p_bw, LAG(io_stall_read_ms) OVER w AS p_sr,
             LAG(io_stall_write_ms) OVER w AS p_sw, LAG(io_stall) OVER w AS p_s
      FROM s WINDOW w AS (PARTITION BY server_name, database_id, file_id ORDER BY captured_at)),
d AS (SELECT server_name, database_id, CAST(date_trunc('minute', captured_at) AS DATE) AS day,
             num_of_reads - p_r AS r, num_of_writes - p_w AS w, num_of_bytes_read - p_br AS br,
             num_of_bytes_written - p_bw AS bw, io_stall - p_s AS st
      FROM l
      WHERE p_at IS NOT NULL AND num_of_reads >= p_r AND num_of_writes >= p_w
        AND num_of_bytes_read >= p_br AND num_of_bytes_written >= p_bw
        AND io_stall_read_ms >= p_sr AND io_stall_write_ms >= p_sw AND io_stall >= p_s),
g AS (SELECT server_name, day, database_id, SUM(r) AS reads, SUM(w) AS writes, SUM(br) AS br,
             SUM(bw) AS bw, SUM(st) AS st FROM d GROUP BY ALL),
t AS (SELECT *, SUM(st) OVER (PARTITION BY server_name, day) AS day_st,
             SUM(br + bw) OVER (PARTITION BY server_name, day) AS day_b FROM g)
SELECT server_name, day, database_id, CAST(reads AS BIGINT) AS reads,
       CAST(writes AS BIGINT) AS writes,
       CAST(CAST((br * 200 + 1048576) // 2097152 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS read_mb,
       CAST(CAST((bw * 200 + 1048576) // 2097152 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS write_mb,
       CAST(st AS BIGINT) AS stall_ms,
       CAST(CASE WHEN reads + writes = 0 THEN 0 ELSE st // (reads + writes) END AS BIGINT) AS latency_ms,
       CASE WHEN day_st != 0 THEN CAST(CAST((st * 100 * 200 + day_st) // (2 * day_st) AS DECIMAL(38, 0))
                                       * 0.01 AS DECIMAL(5, 2)) END AS stall_share_pct,
       CASE WHEN day_b != 0 THEN CAST(CAST(((br + bw) * 100 * 200 + day_b) // (2 * day_b) AS DECIMAL(38, 0))
                                      * 0.01 AS DECIMAL(5, 2)) END AS bytes_share_pct
FROM t
