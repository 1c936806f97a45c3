-- Per server, day and wait category (first matching LIKE pattern): waits accrued over the
-- day's capture intervals, restarts left out, benign types excluded, with seconds and the
-- category's share of the day, rounded half up.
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
c AS (SELECT server_name, CAST(captured_at AS DATE) AS day, wait_type, n, ms, sig,
             CASE
              WHEN wait_type LIKE 'SOS_SCHEDULER_YIELD' THEN 'CPU'
              WHEN wait_type LIKE 'THREADPOOL' THEN 'Worker Thread'
              WHEN wait_type LIKE 'LCK_M_%' THEN 'Lock'
              WHEN wait_type LIKE 'LATCH_%' THEN 'Latch'
              WHEN wait_type LIKE 'PAGELATCH_%' THEN 'Buffer Latch'
              WHEN wait_type LIKE 'PAGEIOLATCH_%' THEN 'Buffer IO'
              WHEN wait_type LIKE 'RESOURCE_SEMAPHORE_QUERY_COMPILE' THEN 'Compilation'
              WHEN wait_type LIKE 'CLR%' OR wait_type LIKE 'SQLCLR%' THEN 'SQL CLR'
              WHEN wait_type LIKE 'DBMIRROR%' THEN 'Mirroring'
              WHEN wait_type LIKE 'XACT%' OR wait_type LIKE 'DTC%' OR wait_type LIKE 'TRAN_MARKLATCH_%' OR wait_type LIKE 'MSQL_XACT_%' OR wait_type LIKE 'TRANSACTION_MUTEX' THEN 'Transaction'
              WHEN wait_type LIKE 'SLEEP_%' OR wait_type LIKE 'LAZYWRITER_SLEEP' OR wait_type LIKE 'SQLTRACE_BUFFER_FLUSH' OR wait_type LIKE 'SQLTRACE_INCREMENTAL_FLUSH_SLEEP' OR wait_type LIKE 'SQLTRACE_WAIT_ENTRIES' OR wait_type LIKE 'FT_IFTS_SCHEDULER_IDLE_WAIT' OR wait_type LIKE 'XE_DISPATCHER_WAIT' OR wait_type LIKE 'REQUEST_FOR_DEADLOCK_SEARCH' OR wait_type LIKE 'LOGMGR_QUEUE' OR wait_type LIKE 'ONDEMAND_TASK_QUEUE' OR wait_type LIKE 'CHECKPOINT_QUEUE' OR wait_type LIKE 'XE_TIMER_EVENT' THEN 'Idle'
              WHEN wait_type LIKE 'PREEMPTIVE_%' THEN 'Preemptive'
              WHEN wait_type LIKE 'LOGMGR' OR wait_type LIKE 'LOGBUFFER' OR wait_type LIKE 'LOGMGR_RESERVE_APPEND' OR wait_type LIKE 'LOGMGR_FLUSH' OR wait_type LIKE 'LOGMGR_PMM_LOG' OR wait_type LIKE 'CHKPT' OR wait_type LIKE 'WRITELOG' THEN 'Tran Log IO'
              WHEN wait_type LIKE 'ASYNC_NETWORK_IO' OR wait_type LIKE 'NET_WAITFOR_PACKET' OR wait_type LIKE 'PROXY_NETWORK_IO' OR wait_type LIKE 'EXTERNAL_SCRIPT_NETWORK_IOF' THEN 'Network IO'
              WHEN wait_type LIKE 'CXPACKET' OR wait_type LIKE 'CXCONSUMER' OR wait_type LIKE 'EXCHANGE' OR wait_type LIKE 'HT%' OR wait_type LIKE 'BMP%' OR wait_type LIKE 'BP%' THEN 'Parallelism'
              WHEN wait_type LIKE 'RESOURCE_SEMAPHORE' OR wait_type LIKE 'CMEMTHREAD' OR wait_type LIKE 'CMEMPARTITIONED' OR wait_type LIKE 'EE_PMOLOCK' OR wait_type LIKE 'MEMORY_ALLOCATION_EXT' OR wait_type LIKE 'RESERVED_MEMORY_ALLOCATION_EXT' OR wait_type LIKE 'MEMORY_GRANT_UPDATE' THEN 'Memory'
              WHEN wait_type LIKE 'WAITFOR' OR wait_type LIKE 'WAIT_FOR_RESULTS' OR wait_type LIKE 'BROKER_RECEIVE_WAITFOR' THEN 'User Wait'
              WHEN wait_type LIKE 'BROKER_%' THEN 'Service Broker'
              WHEN wait_type LIKE 'TRACEWRITE' OR wait_type LIKE 'SQLTRACE_LOCK' OR wait_type LIKE 'SQLTRACE_FILE_BUFFER' OR wait_type LIKE 'SQLTRACE_FILE_WRITE_IO_COMPLETION' OR wait_type LIKE 'SQLTRACE_FILE_READ_IO_COMPLETION' OR wait_type LIKE 'SQLTRACE_PENDING_BUFFER_WRITERS' OR wait_type LIKE 'SQLTRACE_SHUTDOWN' OR wait_type LIKE 'QUERY_TRACEOUT' OR wait_type LIKE 'TRACE_EVTNOTIF' THEN 'Tracing'
              WHEN wait_type LIKE 'FT_RESTART_CRAWL' OR wait_type LIKE 'FULLTEXT GATHERER' OR wait_type LIKE 'MSSEARCH' OR wait_type LIKE 'FT_METADATA_MUTEX' OR wait_type LIKE 'FT_IFTSHC_MUTEX' OR wait_type LIKE 'FT_IFTSISM_MUTEX' OR wait_type LIKE 'FT_IFTS_RWLOCK' OR wait_type LIKE 'FT_COMPROWSET_RWLOCK' OR wait_type LIKE 'FT_MASTER_MERGE' OR wait_type LIKE 'FT_PROPERTYLIST_CACHE' OR wait_type LIKE 'FT_MASTER_MERGE_COORDINATOR' OR wait_type LIKE 'PWAIT_RESOURCE_SEMAPHORE_FT_PARALLEL_QUERY_SYNC' THEN 'Full Text Search'
              WHEN wait_type LIKE 'ASYNC_IO_COMPLETION' OR wait_type LIKE 'IO_COMPLETION' OR wait_type LIKE 'BACKUPIO' OR wait_type LIKE 'WRITE_COMPLETION' OR wait_type LIKE 'IO_QUEUE_LIMIT' OR wait_type LIKE 'IO_RETRY' THEN 'Other Disk IO'
              WHEN wait_type LIKE 'LOG_RATE_GOVERNOR' OR wait_type LIKE 'POOL_LOG_RATE_GOVERNOR' OR wait_type LIKE 'HADR_THROTTLE_LOG_RATE_GOVERNOR' OR wait_type LIKE 'INSTANCE_LOG_RATE_GOVERNOR' THEN 'Log Rate Governor'
              WHEN wait_type LIKE 'SE_REPL_%' OR wait_type LIKE 'REPL_%' OR wait_type LIKE 'HADR_%' OR wait_type LIKE 'PWAIT_HADR_%' OR wait_type LIKE 'REPLICA_WRITES' OR wait_type LIKE 'FCB_REPLICA_WRITE' OR wait_type LIKE 'FCB_REPLICA_READ' OR wait_type LIKE 'PWAIT_HADRSIM' THEN 'Replication'
              ELSE 'Other' END AS category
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
        'XE_DISPATCHER_JOIN', 'XE_DISPATCHER_WAIT', 'XE_TIMER_EVENT')),
g AS (SELECT server_name, day, category, COUNT(DISTINCT wait_type) AS wait_types,
             SUM(n) AS n, SUM(ms) AS ms, SUM(sig) AS sig
      FROM c GROUP BY ALL HAVING SUM(ms) > 0),
r AS (SELECT *, SUM(ms) OVER (PARTITION BY server_name, day) AS total FROM g)
SELECT server_name, day, category, wait_types, CAST(n AS BIGINT) AS waiting_tasks_count,
       CAST(CAST(sign(ms) * ((abs(ms) * 200 + 1000) // 2000) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(18, 2)) AS wait_s,
       CAST(CAST(sign(sig) * ((abs(sig) * 200 + 1000) // 2000) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(18, 2)) AS signal_s,
       CASE WHEN total != 0 THEN
         CAST(CAST(sign(ms) * sign(total) * ((abs(ms) * 100 * 200 + abs(total)) // (2 * abs(total)))
                   AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) END AS percentage
FROM r
