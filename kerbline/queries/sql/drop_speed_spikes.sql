-- Within a chain of jumps that are at most three rows apart, the first pairs with the second, and so on.
-- uses: trip_steps
WITH jumps AS (
    SELECT trip_id, reading_no, reading_no - lag(reading_no) OVER (PARTITION BY trip_id ORDER BY ts) AS distance
    FROM trip_steps
    WHERE reading_no >= 3 AND abs(speed - speed_before) >= 3
), chains AS (
    SELECT *, count(*) FILTER (distance > 3) OVER (PARTITION BY trip_id ORDER BY reading_no) AS chain_no FROM jumps
), spikes AS (
    SELECT trip_id, unnest(range(reading_no - distance, reading_no)) AS reading_no
    FROM chains
    QUALIFY row_number() OVER (PARTITION BY trip_id, chain_no ORDER BY chains.reading_no) % 2 = 0
)
SELECT trip_id, ts, lat, lon, heading, speed FROM trip_steps ANTI JOIN spikes USING (trip_id, reading_no)
