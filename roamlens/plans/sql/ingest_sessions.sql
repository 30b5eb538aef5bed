SELECT DISTINCT * FROM sessions WHERE user_id IN (SELECT user_id FROM users)
