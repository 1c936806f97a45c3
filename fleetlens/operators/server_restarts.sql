-- Service restarts: captures whose start time differs from the previous capture's (one start
-- time per capture, the latest), with uptime before in minute boundaries crossed.
WITH c AS (SELECT server_name, captured_at, MAX(sqlserver_start_time) AS st
           FROM servers GROUP BY ALL),
l AS (SELECT *, LAG(captured_at) OVER w AS prev_at, LAG(st) OVER w AS prev_st
      FROM c WINDOW w AS (PARTITION BY server_name ORDER BY captured_at))
SELECT server_name, captured_at AS detected_at, prev_at AS previous_captured_at,
       prev_st AS previous_start_time, st AS new_start_time,
       CAST((epoch_us(date_trunc('minute', st)) - epoch_us(date_trunc('minute', prev_st)))
            // 60000000 AS BIGINT) AS uptime_before_minutes
FROM l WHERE prev_st IS NOT NULL AND st != prev_st
