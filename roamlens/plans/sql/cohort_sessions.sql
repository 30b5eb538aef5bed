WITH s AS (SELECT DISTINCT * FROM sessions),
recent AS (
  SELECT user_id FROM s WHERE session_start >= TIMESTAMP '2023-01-04 00:00:00'
  GROUP BY user_id HAVING COUNT(*) > 7
)
SELECT s.* FROM s WHERE s.user_id IN (SELECT user_id FROM recent)
