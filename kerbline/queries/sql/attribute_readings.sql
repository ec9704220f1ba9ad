-- uses: file_trips, best_reading_per_second
SELECT file_name, row_id, ts, trip.bus_id, operator_no, route, uts_depot, lat, lon, heading,
    round(reading.speed * (3600 / 5280), 9) AS speed
FROM file_trips trip JOIN best_reading_per_second reading USING (file_name)
WHERE ts BETWEEN pull_out AND pull_in AND uts_depot IS NOT NULL
  AND event || application || module || status IS NOT NULL AND lat + lon + heading + reading.speed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name, row_id ORDER BY ts) > 1
