-- Requests with a completion estimate: expected finish to the whole second.
SELECT server_name, captured_at, session_id, request_id, command, percent_complete, start_time,
       estimated_completion_time, total_elapsed_time // 60000 AS elapsed_min,
       date_trunc('second', captured_at + to_milliseconds(estimated_completion_time)) AS expected_finish
FROM requests WHERE estimated_completion_time > 0
