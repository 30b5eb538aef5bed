-- Sessions, trips and clicks of every active user (more than seven distinct sessions starting on
-- or after 2023-01-04), over all of the user's sessions. Spark SQL over the registered tables.
WITH unique_sessions AS (
  SELECT DISTINCT * FROM sessions
),
active AS (
  SELECT user_id
  FROM unique_sessions
  WHERE session_start >= TIMESTAMP_NTZ '2023-01-04 00:00:00'
  GROUP BY user_id
  HAVING COUNT(*) > 7
)
SELECT s.user_id,
       COUNT(*) AS total_sessions,
       COUNT(s.trip_id) AS total_trips,
       SUM(s.page_clicks) AS total_clicks,
       AVG(s.page_clicks) AS average_clicks
FROM unique_sessions s
LEFT SEMI JOIN active a ON a.user_id = s.user_id
LEFT SEMI JOIN users u ON u.user_id = s.user_id
GROUP BY s.user_id
