-- uses: trip_steps
WITH capped AS (
    SELECT *, if(bus_id BETWEEN 1527 AND 2716, 60, 40) AS speed_cap FROM trip_steps JOIN trips USING (trip_id)
), numbered AS (
    SELECT *, count(*) FILTER (speed <= speed_cap OR step_seconds > 10) OVER (PARTITION BY trip_id ORDER BY ts) AS breaks
    FROM capped
)
SELECT trip_id, min(ts) AS start_ts, max(ts) AS end_ts, bus_id, operator_id, speed_cap,
    count(*) AS readings, max(speed) AS max_speed
FROM numbered
WHERE speed > speed_cap
GROUP BY trip_id, bus_id, operator_id, speed_cap, breaks
