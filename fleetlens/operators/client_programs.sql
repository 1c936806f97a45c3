-- Distinct client program, interface, domain and user per capture, NULL a value of its own.
SELECT server_name, captured_at, program_name, client_interface_name, nt_domain, nt_user_name,
       COUNT(DISTINCT session_id) AS sessions
FROM sessions GROUP BY ALL
