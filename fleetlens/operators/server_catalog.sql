-- One row per server: settings of its latest capture, span, captures and restarts.
SELECT server_name,
       arg_max(instance_name, captured_at) AS instance_name,
       arg_max(product_version, captured_at) AS product_version,
       arg_max(availability_group, captured_at) AS availability_group,
       arg_max(workload, captured_at) AS workload, arg_max(cpu_count, captured_at) AS cpu_count,
       arg_max(buffer_pool_mb, captured_at) AS buffer_pool_mb,
       arg_max(is_clustered, captured_at) AS is_clustered,
       arg_max(is_hadr_enabled, captured_at) AS is_hadr_enabled,
       arg_max("collation", captured_at) AS "collation",
       MIN(captured_at) AS first_captured_at, MAX(captured_at) AS last_captured_at,
       COUNT(DISTINCT captured_at) AS captures,
       COUNT(DISTINCT sqlserver_start_time) - 1 AS restarts
FROM servers GROUP BY server_name
