SELECT source_system, origin, destination, count(*) AS segments,
       count(DISTINCT booking_id) AS bookings, count(DISTINCT passenger_name) AS passengers
FROM staging.stage_bookings
GROUP BY source_system, origin, destination
