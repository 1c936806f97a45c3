-- Oldest tenth (rounded up) of each server whose estimated history (128 bytes a row) is over 20 MB.
WITH n AS (SELECT server_name, COUNT(*) AS n FROM file_stats GROUP BY server_name),
r AS (SELECT f.*, ROW_NUMBER() OVER (PARTITION BY f.server_name
                                     ORDER BY captured_at, database_id, file_id, loaded_at) AS rn,
             n.n, n.n * 128.0 / 1048576 > 20 AS over
      FROM file_stats f JOIN n USING (server_name))
SELECT server_name, captured_at, loaded_at, database_id, file_id, sample_ms, num_of_reads,
       num_of_bytes_read, io_stall_read_ms, num_of_writes, num_of_bytes_written, io_stall_write_ms,
       io_stall, io_stall_queued_read_ms, io_stall_queued_write_ms, size_on_disk_bytes
FROM r WHERE NOT over OR rn > (n * 10 + 99) // 100
