SELECT s.session_id, s.user_id, s.session_start, u.birthdate, u.gender, u.home_city, u.home_airport_lat, u.home_airport_lon
FROM (SELECT DISTINCT * FROM sessions) s JOIN users u ON u.user_id = s.user_id
