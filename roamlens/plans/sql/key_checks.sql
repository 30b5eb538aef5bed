SELECT 'users' AS table_name, 'user_id' AS key,
    (SELECT COUNT(*) FROM (SELECT user_id FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1)) AS repeated_keys,
    (SELECT COUNT(*) FROM users WHERE user_id IS NULL) AS null_keys
UNION ALL SELECT 'flights', 'trip_id',
    (SELECT COUNT(*) FROM (SELECT trip_id FROM flights WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING COUNT(*) > 1)),
    (SELECT COUNT(*) FROM flights WHERE trip_id IS NULL)
UNION ALL SELECT 'hotels', 'trip_id',
    (SELECT COUNT(*) FROM (SELECT trip_id FROM hotels WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING COUNT(*) > 1)),
    (SELECT COUNT(*) FROM hotels WHERE trip_id IS NULL)
