SELECT trip_id, ts, bus_id, if(bus_id BETWEEN 1527 AND 2716, 'express', 'local') AS vehicle_class, speed
FROM trip_readings JOIN trips USING (trip_id)
WHERE speed <= if(vehicle_class = 'express', 60, 40)
