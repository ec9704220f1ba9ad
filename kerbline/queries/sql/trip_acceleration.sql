-- uses: trip_steps
SELECT trip_id, ts, speed,
    coalesce(round_even((speed - speed_before) / step_seconds * 1e9, 0) / 1e9, 0) AS acceleration,
    round_even(acceleration * (1609.34::double / 3600) * 1e9, 0) / 1e9 AS g_force,
    round_even(acceleration * (1609.34::double / 3600) / 9.81 * 1e9, 0) / 1e9 AS g_force_g
FROM trip_steps
