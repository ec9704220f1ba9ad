-- uses: trip_steps
SELECT trip_id, bus_id, operator_id, count(ts) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
    coalesce(sum(step_seconds) FILTER (step_seconds <= 10), 0)::bigint AS logged_seconds,
    coalesce(sum(step_seconds) FILTER (step_seconds <= 10 AND speed = 0 AND speed_before = 0), 0)::bigint
        AS standing_seconds,
    coalesce(sum((speed + speed_before) / 2 * step_seconds / 3600 ORDER BY ts) FILTER (step_seconds <= 10), 0) AS miles,
    max(speed) AS max_speed
FROM trips LEFT JOIN trip_steps USING (trip_id)
GROUP BY ALL
