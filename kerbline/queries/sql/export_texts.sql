-- The cells of every data row by the names in its file's header, as written.
-- uses: export_lines
SELECT folder, file_name, row_no,
    nullif(cells[list_position(header, 'Lat')], '') AS lat,
    nullif(cells[list_position(header, 'Long')], '') AS lon,
    nullif(cells[list_position(header, 'Heading')], '') AS heading,
    nullif(cells[list_position(header, 'DateTime')], '') AS ts,
    nullif(cells[list_position(header, 'Operator')], '') AS operator_id,
    nullif(cells[list_position(header, 'Route')], '') AS route,
    nullif(cells[list_position(header, 'Depot')], '') AS depot,
    nullif(cells[list_position(header, 'Division')], '') AS division,
    nullif(cells[list_position(header, 'UTSDepot')], '') AS uts_depot,
    nullif(cells[list_position(header, 'Bus_ID')], '') AS bus_id,
    nullif(cells[list_position(header, 'Speed')], '') AS speed,
    nullif(cells[list_position(header, 'Acceleration')], '') AS acceleration,
    nullif(cells[list_position(header, 'G_Force')], '') AS g_force,
    nullif(cells[list_position(header, 'G_Force_g')], '') AS g_force_g,
    nullif(cells[list_position(header, 'Haversine')], '') AS haversine,
    nullif(cells[list_position(header, 'Vincenty')], '') AS vincenty,
    nullif(cells[list_position(header, 'GPS Speed')], '') AS gps_speed,
    nullif(cells[list_position(header, 'GPS_Acceleration')], '') AS gps_acceleration,
    nullif(cells[list_position(header, 'GPS_G_Force')], '') AS gps_g_force,
    nullif(cells[list_position(header, 'GPS_G_Force_g')], '') AS gps_g_force_g,
    nullif(cells[list_position(header, 'Harsh Acceleration')], '') AS harsh_acceleration,
    nullif(cells[list_position(header, 'Harsh Acceleration Unique')], '') AS harsh_acceleration_unique,
    nullif(cells[list_position(header, 'Harsh Braking')], '') AS harsh_braking,
    nullif(cells[list_position(header, 'Harsh Braking Unique')], '') AS harsh_braking_unique,
    nullif(cells[list_position(header, 'division_harbor')], '') AS division_harbor,
    nullif(cells[list_position(header, 'division_uplands')], '') AS division_uplands,
    nullif(cells[list_position(header, 'division_old_town')], '') AS division_old_town,
    nullif(cells[list_position(header, 'division_lakes_north')], '') AS division_lakes_north,
    nullif(cells[list_position(header, 'division_lakes_south')], '') AS division_lakes_south,
    nullif(cells[list_position(header, 'division_outer_isle')], '') AS division_outer_isle,
    nullif(cells[list_position(header, 'datetime_hour')], '') AS datetime_hour,
    nullif(cells[list_position(header, 'Hour of the Day')], '') AS hour_of_day,
    nullif(cells[list_position(header, 'map_grouping')], '') AS map_grouping,
    nullif(cells[list_position(header, 'map_grouping_unique')], '') AS map_grouping_unique,
    nullif(cells[list_position(header, 'DateTime Backup')], '') AS datetime_backup
FROM export_lines
