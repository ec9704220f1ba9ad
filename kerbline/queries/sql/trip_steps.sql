-- Every reading with its number in the trip and the step that leads to it.
SELECT *, row_number() OVER trip AS reading_no, count(*) OVER (PARTITION BY trip_id) AS trip_length,
    lag(speed) OVER trip AS speed_before, lead(speed) OVER trip AS speed_after,
    (lat, lon, heading) IS DISTINCT FROM lag((lat, lon, heading)) OVER trip AS is_new_fix,
    date_diff('second', lag(ts) OVER trip, ts) AS step_seconds
FROM trip_readings
WINDOW trip AS (PARTITION BY trip_id ORDER BY ts)
