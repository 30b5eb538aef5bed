SELECT s.session_id, s.user_id, s.trip_id, f.base_fare_usd, f.checked_bags, f.destination_airport, h.nights, h.rooms, h.hotel_per_room_usd
FROM (SELECT DISTINCT * FROM sessions) s
LEFT JOIN flights f ON f.trip_id = s.trip_id
LEFT JOIN hotels h ON h.trip_id = s.trip_id
