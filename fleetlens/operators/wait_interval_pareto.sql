-- The 95% wait ranking over the waits accrued between consecutive captures of each server.
-- A wait type new in the later capture counts from 0; an interval in which any wait type's
-- count or time fell (a restart) gives no rows.  Same cut and rounding as wait_pareto.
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
w AS (SELECT *, SUM(ms) OVER (PARTITION BY server_name, captured_at) AS total,
             ROW_NUMBER() OVER (PARTITION BY server_name, captured_at ORDER BY ms DESC, wait_type) AS rn
      FROM ok WHERE n <> 0 AND wait_type NOT IN (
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
        'XE_DISPATCHER_JOIN', 'XE_DISPATCHER_WAIT', 'XE_TIMER_EVENT')),
kept AS (SELECT *, SUM(ms) OVER (PARTITION BY server_name, captured_at ORDER BY rn
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
         FROM w)
SELECT server_name, captured_at, prev_captured_at, CAST(rn AS INTEGER) AS rank, wait_type,
       CAST(CAST((ms * 2 + 10) // 20 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(16, 2)) AS wait_s,
       CAST(CAST(((ms - sig) * 2 + 10) // 20 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(16, 2)) AS resource_s,
       CAST(CAST((sig * 2 + 10) // 20 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(16, 2)) AS signal_s,
       n AS waiting_tasks_count,
       CAST(CAST((CAST(ms AS HUGEINT) * 20000 + total) // (2 * total) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(5, 2)) AS percentage,
       CAST(CAST((CAST(ms AS HUGEINT) * 20 + n) // (2 * n) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(16, 4)) AS avg_wait_s,
       CAST(CAST((CAST(ms - sig AS HUGEINT) * 20 + n) // (2 * n) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(16, 4)) AS avg_resource_s,
       CAST(CAST((CAST(sig AS HUGEINT) * 20 + n) // (2 * n) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(16, 4)) AS avg_signal_s,
       'https://www.sqlskills.com/help/waits/' || wait_type AS help_url
FROM kept WHERE 100 * COALESCE(before, 0) < 95 * total
