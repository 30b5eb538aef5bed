SELECT user_id, COUNT(*) AS recent_sessions
FROM (SELECT DISTINCT * FROM sessions)
WHERE session_start >= TIMESTAMP '2023-01-04 00:00:00'
GROUP BY user_id HAVING COUNT(*) > 7
