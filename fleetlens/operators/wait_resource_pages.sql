-- Page-latch waits: page number after the last ':', database before the first, page kind.
WITH r AS (
  SELECT server_name, captured_at, session_id, request_id, wait_type, wait_resource,
         TRY_CAST(trim(split_part(trim(wait_resource), ':', 1)) AS INTEGER) AS database_id,
         CASE WHEN strpos(wait_resource, ':') > 0 THEN
           TRY_CAST(trim(string_split(trim(wait_resource), ':')[-1]) AS BIGINT) END AS page_id
  FROM requests WHERE wait_type LIKE 'PAGELATCH\_%' ESCAPE '\' OR wait_type LIKE 'PAGEIOLATCH\_%' ESCAPE '\')
SELECT *, CASE WHEN page_id IS NULL THEN NULL
               WHEN page_id = 1 OR page_id % 8088 = 0 THEN 'PFS'
               WHEN page_id = 2 OR page_id % 511232 = 0 THEN 'GAM'
               WHEN page_id = 3 OR page_id % 511232 = 1 THEN 'SGAM' ELSE 'other' END AS page_kind
FROM r
