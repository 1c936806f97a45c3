-- Signal wait share per snapshot over all wait types, half-up to two decimals.
SELECT server_name, captured_at, SUM(wait_time_ms) AS total_wait_ms,
       SUM(signal_wait_time_ms) AS signal_wait_ms,
       CASE WHEN SUM(wait_time_ms) = 0 THEN NULL ELSE
         CAST(CAST((SUM(signal_wait_time_ms) * 20000 + SUM(wait_time_ms)) // (2 * SUM(wait_time_ms))
                   AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) END AS signal_pct,
       CASE WHEN SUM(wait_time_ms) = 0 THEN NULL ELSE
         (SUM(signal_wait_time_ms) * 20000 + SUM(wait_time_ms)) // (2 * SUM(wait_time_ms)) > 1500 END
         AS over_limit
FROM wait_stats GROUP BY server_name, captured_at
