SELECT * FROM sessions WHERE session_start >= TIMESTAMP '2023-01-04 00:00:00'
