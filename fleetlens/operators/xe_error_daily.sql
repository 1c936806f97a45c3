-- Per server, day, error number and severity: reports, first and last report time, and the
-- message of the first report in file order, over the reported-error table.
WITH e AS (SELECT DISTINCT ON (server_name, file_name, file_offset) * FROM xe_events
           WHERE object_name = 'error_reported'
           ORDER BY server_name, file_name, file_offset, captured_at)
, t AS (SELECT server_name, file_name, file_offset,
       TRY_CAST(NULLIF(regexp_replace(regexp_extract(event_data, '<event [^>]*timestamp="([^"]*)"', 1),
                                      '(Z|[+-][0-9]{2}:[0-9]{2})$', ''), '') AS TIMESTAMP) AS event_timestamp_utc,
       TRY_CAST(trim(regexp_extract(event_data, '<data name="error_number"><value>([^<]*)</value>', 1)) AS INTEGER) AS error_number,
       TRY_CAST(trim(regexp_extract(event_data, '<data name="severity"><value>([^<]*)</value>', 1)) AS INTEGER) AS severity,
       TRY_CAST(trim(regexp_extract(event_data, '<data name="state"><value>([^<]*)</value>', 1)) AS INTEGER) AS state,
       TRY_CAST(trim(regexp_extract(event_data, '<data name="user_defined"><value>([^<]*)</value>', 1)) AS BOOLEAN) AS user_defined,
       TRY_CAST(trim(regexp_extract(event_data, '<data name="category"><value>([^<]*)</value>', 1)) AS INTEGER) AS category,
       NULLIF(regexp_extract(event_data, '<data name="category"><value>[^<]*</value><text>([^<]*)</text>', 1), '') AS category_desc,
       NULLIF(regexp_extract(event_data, '<data name="destination"><value>([^<]*)</value>', 1), '') AS destination,
       NULLIF(regexp_extract(event_data, '<data name="destination"><value>[^<]*</value><text>([^<]*)</text>', 1), '') AS destination_desc,
       TRY_CAST(trim(regexp_extract(event_data, '<data name="is_intercepted"><value>([^<]*)</value>', 1)) AS BOOLEAN) AS is_intercepted,
       replace(replace(replace(replace(replace(NULLIF(regexp_extract(event_data, '<data name="message"><value>([^<]*)</value>', 1), ''), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS message,
       event_data
FROM e)
SELECT server_name, CAST(event_timestamp_utc AS DATE) AS day, error_number, severity,
       COUNT(*) AS events, MIN(event_timestamp_utc) AS first_utc,
       MAX(event_timestamp_utc) AS last_utc,
       arg_min(message, {'f': file_name, 'o': file_offset}) AS first_message
FROM t GROUP BY ALL
