-- Signals in time order per server; one more than ten minutes after the last starts an incident.
WITH events AS (
    SELECT server_name, object_name, timestamp_utc + INTERVAL 3 HOUR AS moment, event_data FROM xe_events
    QUALIFY row_number() OVER (PARTITION BY server_name, file_name, file_offset ORDER BY captured_at) = 1
), signals AS (
    SELECT DISTINCT server_name, sqlserver_start_time AS moment, 'restart' AS kind FROM servers s
    WHERE sqlserver_start_time > (SELECT min(sqlserver_start_time) FROM servers f WHERE f.server_name = s.server_name)
    UNION ALL SELECT server_name, moment, 'deadlock' FROM events WHERE object_name = 'xml_deadlock_report'
    UNION ALL SELECT server_name, moment, 'error' FROM events WHERE object_name = 'error_reported'
     AND TRY_CAST(regexp_extract(event_data, '<data name="severity">\s*<value>([^<]*)</value>', 1) AS INT) >= 20
    UNION ALL SELECT server_name, moment, 'check' FROM events
    WHERE object_name = 'sp_server_diagnostics_component_result'
     AND regexp_extract(event_data, '<data name="state">\s*<value>[^<]*</value>\s*<text>([^<]*)</text>', 1) = 'ERROR'
    UNION ALL SELECT server_name, captured_at, 'blocked' FROM (
        SELECT DISTINCT server_name, captured_at, session_id, request_id FROM requests WHERE blocking_session_id <> 0)
), marked AS (
    SELECT *, coalesce(moment > lag(moment) OVER w + INTERVAL 10 MINUTE, true) AS opens FROM signals
    WINDOW w AS (PARTITION BY server_name ORDER BY moment)
), numbered AS (
    SELECT *, sum(opens :: INT) OVER (PARTITION BY server_name ORDER BY moment) AS incident FROM marked
)
SELECT server_name, min(moment) AS started_at, max(moment) AS ended_at, count(*) FILTER (kind = 'restart') AS restarts,
       count(*) FILTER (kind = 'deadlock') AS deadlocks, count(*) FILTER (kind = 'error') AS severe_errors,
       count(*) FILTER (kind = 'check') AS failed_checks, count(*) FILTER (kind = 'blocked') AS blocked_requests
FROM numbered GROUP BY server_name, incident
