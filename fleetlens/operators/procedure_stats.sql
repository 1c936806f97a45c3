WITH latest AS (
  SELECT * FROM settings_exports QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server_name)
), p AS (
  SELECT server_name, UNNEST(proc_stats, recursive := true) FROM latest
), plans AS (
  SELECT server_name, captured_at, UNNEST(query_plans, recursive := true) FROM settings_exports
), plan AS (
  SELECT server_name, plan_handle, max_by(query_plan, captured_at) AS query_plan FROM plans GROUP BY ALL
), catalog AS (
  SELECT * FROM catalog_exports QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server_name)
), o AS (
  SELECT server_name, UNNEST(objects, recursive := true) FROM catalog
), b AS (
  SELECT server_name, UNNEST(databases, recursive := true) FROM catalog
), handles AS (
  SELECT server_name, sql_handle, min_by(text, captured_at) AS text FROM sql_texts GROUP BY ALL
), texts AS (
  SELECT server_name, database_id, object_id, string_agg(text, '' ORDER BY sql_handle) AS procedure_text, 0 AS texts_left_out
  FROM (SELECT DISTINCT server_name, database_id, object_id, sql_handle FROM p) JOIN handles USING (server_name, sql_handle)
  GROUP BY ALL
)
SELECT p.server_name, p.database_id, CASE WHEN p.database_id = 32767 THEN 'ResourceDB' ELSE b.name END AS database_name,
       p.object_id, CASE WHEN p.database_id <> 32767 THEN o.name END AS object_name, p.type_desc, p.plan_handle, p.cached_time,
       p.last_execution_time, p.execution_count,
       total_elapsed_time // execution_count AS avg_elapsed_time, total_worker_time // execution_count AS avg_worker_time,
       total_logical_reads // execution_count AS avg_logical_reads, total_physical_reads // execution_count AS avg_physical_reads,
       total_logical_writes // execution_count AS avg_logical_writes,
       last_elapsed_time, last_worker_time, min_worker_time, max_worker_time, last_logical_reads, min_logical_reads,
       max_logical_reads, last_physical_reads, min_physical_reads, max_physical_reads, last_logical_writes,
       min_logical_writes, max_logical_writes, procedure_text, texts_left_out, query_plan,
       list_sum(list_transform(regexp_extract_all(query_plan, 'StatementSubTreeCost="([^"]*)"', 1), lambda x: x::DOUBLE)) AS plan_cost
FROM p LEFT JOIN o ON o.server_name = p.server_name AND o.database_id = p.database_id AND o.object_id = p.object_id
LEFT JOIN b ON b.server_name = p.server_name AND b.database_id = p.database_id
LEFT JOIN plan ON plan.server_name = p.server_name AND plan.plan_handle = p.plan_handle
LEFT JOIN texts ON texts.server_name = p.server_name AND texts.database_id = p.database_id AND texts.object_id = p.object_id
