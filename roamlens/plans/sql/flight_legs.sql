SELECT s.session_id, s.user_id, s.trip_id, f.origin_airport, f.destination_airport,
       u.home_airport_lat, u.home_airport_lon, f.destination_airport_lat, f.destination_airport_lon
FROM (SELECT DISTINCT * FROM sessions) s
JOIN flights f ON f.trip_id = s.trip_id
JOIN users u ON u.user_id = s.user_id
