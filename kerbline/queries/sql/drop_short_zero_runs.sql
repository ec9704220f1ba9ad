-- uses: trip_steps
WITH zeros AS (
    SELECT *, reading_no - row_number() OVER (PARTITION BY trip_id ORDER BY ts) AS run FROM trip_steps WHERE speed = 0
), dropouts AS (
    SELECT trip_id, unnest(list(ts)) AS ts
    FROM zeros
    GROUP BY trip_id, run
    HAVING count(*) <= 2 AND min(reading_no) > 2
       AND first(speed_before ORDER BY zeros.ts) > 0 AND last(speed_after ORDER BY zeros.ts) > 0
)
SELECT * FROM trip_readings ANTI JOIN dropouts USING (trip_id, ts)
