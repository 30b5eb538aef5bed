SELECT 'users' AS table_name, COUNT(*) AS row_count FROM users
UNION ALL SELECT 'sessions', COUNT(*) FROM sessions
UNION ALL SELECT 'flights', COUNT(*) FROM flights
UNION ALL SELECT 'hotels', COUNT(*) FROM hotels
