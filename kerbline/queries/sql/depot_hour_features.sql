SELECT trip_id, ts, uts_depot, depot, division,
    division IS NOT DISTINCT FROM 'Harbor' AS division_harbor,
    division IS NOT DISTINCT FROM 'Uplands' AS division_uplands,
    division IS NOT DISTINCT FROM 'Old Town' AS division_old_town,
    division IS NOT DISTINCT FROM 'Lakes North' AS division_lakes_north,
    division IS NOT DISTINCT FROM 'Lakes South' AS division_lakes_south,
    division IS NOT DISTINCT FROM 'Outer Isle' AS division_outer_isle,
    date_trunc('hour', ts) AS datetime_hour, hour(ts)::int AS hour_of_day
FROM trip_readings LEFT JOIN trips USING (trip_id) LEFT JOIN depots ON code = uts_depot
