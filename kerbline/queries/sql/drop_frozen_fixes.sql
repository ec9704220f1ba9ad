-- uses: trip_steps
WITH fixes AS (
    SELECT *, count(*) FILTER (is_new_fix) OVER (PARTITION BY trip_id ORDER BY ts) AS fix_no FROM trip_steps
), frozen AS (
    SELECT trip_id, max(ts) AS ts
    FROM fixes
    GROUP BY trip_id, fix_no
    HAVING count(*) = 2 AND max(reading_no) < max(trip_length)
)
SELECT * FROM trip_readings ANTI JOIN frozen USING (trip_id, ts)
