WITH tasks AS (
  SELECT server_name, captured_at, UNNEST(waiting_tasks, recursive := true) FROM activity_exports
)
SELECT server_name, captured_at, waiting_task_address, session_id, exec_context_id, wait_type, wait_duration_ms,
       blocking_session_id, resource_description,
       TRY_CAST(CASE WHEN wait_type LIKE 'PAGE%' THEN regexp_extract(resource_description, '^\d+:\d+:(\d+)', 1)
                     WHEN wait_type LIKE 'LCK%' THEN regexp_extract(resource_description, 'pageid=(\d+)', 1) END AS BIGINT) AS page_id,
       TRY_CAST(CASE WHEN wait_type LIKE 'LCK%'
                     THEN regexp_extract(resource_description, 'associatedObjectId=(\d+)', 1) END AS BIGINT) AS object_id,
       count(*) OVER task AS waits
FROM tasks
WINDOW task AS (PARTITION BY server_name, captured_at, waiting_task_address, session_id, exec_context_id)
QUALIFY row_number() OVER (PARTITION BY server_name, captured_at, waiting_task_address, session_id, exec_context_id
  ORDER BY wait_duration_ms DESC, blocking_session_id NULLS LAST, wait_type, resource_description NULLS FIRST) = 1
