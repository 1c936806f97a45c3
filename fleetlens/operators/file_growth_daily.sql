-- Per file and day: size at the first and last sample with a size, and the growth.
SELECT server_name, database_id, file_id, CAST(captured_at AS DATE) AS day,
       COUNT(DISTINCT captured_at) AS samples,
       arg_min(size_on_disk_bytes, captured_at) AS first_bytes,
       arg_max(size_on_disk_bytes, captured_at) AS last_bytes,
       arg_max(size_on_disk_bytes, captured_at) - arg_min(size_on_disk_bytes, captured_at)
         AS growth_bytes
FROM file_stats WHERE size_on_disk_bytes IS NOT NULL
GROUP BY server_name, database_id, file_id, CAST(captured_at AS DATE)
