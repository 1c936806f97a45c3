-- Minute boundaries crossed since service start, and the same as 'Dd Hh Mm'.
WITH s AS (SELECT DISTINCT server_name, captured_at, sqlserver_start_time FROM servers),
m AS (SELECT *, CAST((epoch(date_trunc('minute', captured_at))
                      - epoch(date_trunc('minute', sqlserver_start_time))) // 60 AS BIGINT) AS u
      FROM s)
SELECT server_name, captured_at, sqlserver_start_time, u AS uptime_minutes,
       CAST(u // 1440 AS VARCHAR) || 'd ' || CAST((u % 1440) // 60 AS VARCHAR) || 'h '
         || CAST(u % 60 AS VARCHAR) || 'm' AS uptime_text
FROM m
