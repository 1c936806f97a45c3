-- The counter history after ingestion: valid samples once each, from their earliest arrival.
WITH ok AS (SELECT * FROM file_stats
            WHERE server_name IS NOT NULL AND captured_at IS NOT NULL AND database_id IS NOT NULL
              AND file_id IS NOT NULL
              AND COALESCE(sample_ms >= 0, TRUE) AND COALESCE(num_of_reads >= 0, TRUE)
              AND COALESCE(num_of_bytes_read >= 0, TRUE) AND COALESCE(io_stall_read_ms >= 0, TRUE)
              AND COALESCE(num_of_writes >= 0, TRUE) AND COALESCE(num_of_bytes_written >= 0, TRUE)
              AND COALESCE(io_stall_write_ms >= 0, TRUE) AND COALESCE(io_stall >= 0, TRUE)
              AND COALESCE(io_stall_queued_read_ms >= 0, TRUE)
              AND COALESCE(io_stall_queued_write_ms >= 0, TRUE)),
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY server_name, database_id, file_id, captured_at
                                   ORDER BY loaded_at) AS rn FROM ok)
SELECT server_name, database_id, file_id, captured_at, date_trunc('minute', captured_at) AS minute,
       CAST(captured_at AS DATE) AS capture_date, loaded_at, sample_ms, num_of_reads,
       num_of_bytes_read, io_stall_read_ms, num_of_writes, num_of_bytes_written, io_stall_write_ms,
       io_stall, io_stall_queued_read_ms, io_stall_queued_write_ms, size_on_disk_bytes
FROM f WHERE rn = 1
