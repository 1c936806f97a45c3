-- Per server, day and wait type: waits accrued over the day's capture intervals (an interval
-- belongs to the day of its later capture; intervals spanning a restart are left out), benign
-- types excluded, ranked by wait time, with seconds and the share of the day, half up.
WITH caps AS (SELECT DISTINCT server_name, captured_at FROM wait_stats),
pairs AS (SELECT server_name, captured_at,
                 LAG(captured_at) OVER (PARTITION BY server_name ORDER BY captured_at) AS prev_captured_at
          FROM caps),
d AS (SELECT c.server_name, c.captured_at, p.prev_captured_at, c.wait_type,
             c.waiting_tasks_count - COALESCE(o.waiting_tasks_count, 0) AS n,
             c.wait_time_ms - COALESCE(o.wait_time_ms, 0) AS ms,
             c.signal_wait_time_ms - COALESCE(o.signal_wait_time_ms, 0) AS sig,
             (c.waiting_tasks_count < o.waiting_tasks_count OR c.wait_time_ms < o.wait_time_ms) AS fell
      FROM wait_stats c JOIN pairs p USING (server_name, captured_at)
      LEFT JOIN wait_stats o ON o.server_name = c.server_name AND o.captured_at = p.prev_captured_at
                             AND o.wait_type = c.wait_type
      WHERE p.prev_captured_at IS NOT NULL),
ok AS (SELECT * FROM d WHERE (server_name, captured_at) NOT IN
         (SELECT server_name, captured_at FROM d WHERE fell)),
g AS (SELECT server_name, CAST(captured_at AS DATE) AS day, wait_type, COUNT(*) AS intervals,
             SUM(n) AS n, SUM(ms) AS ms, SUM(sig) AS sig
      FROM ok WHERE wait_type NOT IN (
        'BROKER_EVENTHANDLER', 'BROKER_RECEIVE_WAITFOR', 'BROKER_TASK_STOP', 'BROKER_TO_FLUSH',
        'BROKER_TRANSMITTER', 'CHECKPOINT_QUEUE', 'CHKPT', 'CLR_AUTO_EVENT', 'CLR_MANUAL_EVENT',
        'CLR_SEMAPHORE', 'CXCONSUMER', 'DBMIRROR_DBM_EVENT', 'DBMIRROR_EVENTS_QUEUE',
        'DBMIRROR_WORKER_QUEUE', 'DBMIRRORING_CMD', 'DIRTY_PAGE_POLL', 'DISPATCHER_QUEUE_SEMAPHORE',
        'EXECSYNC', 'FSAGENT', 'FT_IFTS_SCHEDULER_IDLE_WAIT', 'FT_IFTSHC_MUTEX', 'HADR_CLUSAPI_CALL',
        'HADR_FILESTREAM_IOMGR_IOCOMPLETION', 'HADR_LOGCAPTURE_WAIT', 'HADR_NOTIFICATION_DEQUEUE',
        'HADR_TIMER_TASK', 'HADR_WORK_QUEUE', 'KSOURCE_WAKEUP', 'LAZYWRITER_SLEEP', 'LOGMGR_QUEUE',
        'MEMORY_ALLOCATION_EXT', 'ONDEMAND_TASK_QUEUE', 'PARALLEL_REDO_DRAIN_WORKER',
        'PARALLEL_REDO_LOG_CACHE', 'PARALLEL_REDO_TRAN_LIST', 'PARALLEL_REDO_WORKER_SYNC',
        'PARALLEL_REDO_WORKER_WAIT_WORK', 'PREEMPTIVE_OS_FLUSHFILEBUFFERS',
        'PREEMPTIVE_XE_GETTARGETSTATE', 'PWAIT_ALL_COMPONENTS_INITIALIZED',
        'PWAIT_DIRECTLOGCONSUMER_GETNEXT', 'QDS_PERSIST_TASK_MAIN_LOOP_SLEEP', 'QDS_ASYNC_QUEUE',
        'QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP', 'QDS_SHUTDOWN_QUEUE',
        'REDO_THREAD_PENDING_WORK', 'REQUEST_FOR_DEADLOCK_SEARCH', 'RESOURCE_QUEUE',
        'SERVER_IDLE_CHECK', 'SLEEP_BPOOL_FLUSH', 'SLEEP_DBSTARTUP', 'SLEEP_DCOMSTARTUP',
        'SLEEP_MASTERDBREADY', 'SLEEP_MASTERMDREADY', 'SLEEP_MASTERUPGRADED', 'SLEEP_MSDBSTARTUP',
        'SLEEP_SYSTEMTASK', 'SLEEP_TASK', 'SLEEP_TEMPDBSTARTUP', 'SNI_HTTP_ACCEPT',
        'SOS_WORK_DISPATCHER', 'SP_SERVER_DIAGNOSTICS_SLEEP', 'SQLTRACE_BUFFER_FLUSH',
        'SQLTRACE_INCREMENTAL_FLUSH_SLEEP', 'SQLTRACE_WAIT_ENTRIES', 'VDI_CLIENT_OTHER',
        'WAIT_FOR_RESULTS', 'WAITFOR', 'WAITFOR_TASKSHUTDOWN', 'WAIT_XTP_RECOVERY',
        'WAIT_XTP_HOST_WAIT', 'WAIT_XTP_OFFLINE_CKPT_NEW_LOG', 'WAIT_XTP_CKPT_CLOSE',
        'XE_DISPATCHER_JOIN', 'XE_DISPATCHER_WAIT', 'XE_TIMER_EVENT')
      GROUP BY ALL HAVING SUM(ms) > 0),
r AS (SELECT *, SUM(ms) OVER (PARTITION BY server_name, day) AS total,
             ROW_NUMBER() OVER (PARTITION BY server_name, day ORDER BY ms DESC, wait_type) AS rank
      FROM g)
SELECT server_name, day, CAST(rank AS INTEGER) AS rank, wait_type, intervals,
       CAST(n AS BIGINT) AS waiting_tasks_count,
       CAST(CAST(sign(ms) * ((abs(ms) * 200 + 1000) // 2000) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(18, 2)) AS wait_s,
       CAST(CAST(sign(sig) * ((abs(sig) * 200 + 1000) // 2000) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(18, 2)) AS signal_s,
       CASE WHEN total != 0 THEN
         CAST(CAST(sign(ms) * sign(total) * ((abs(ms) * 100 * 200 + abs(total)) // (2 * abs(total)))
                   AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) END AS percentage
FROM r
