SELECT user_id, COUNT(*) AS sessions, COUNT(trip_id) AS trips, CAST(SUM(page_clicks) AS BIGINT) AS total_clicks, MAX(session_end) AS latest_session_end
FROM (SELECT DISTINCT * FROM sessions) GROUP BY user_id
