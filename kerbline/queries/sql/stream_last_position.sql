-- uses: parse_log_lines
SELECT bus_id, logged_at, file_name, line_no, lat, lon, heading, speed
FROM parse_log_lines
WHERE bus_id IS NOT NULL AND abs(lat) + abs(lon) > 0
QUALIFY row_number() OVER (PARTITION BY bus_id ORDER BY logged_at DESC, file_name DESC, line_no DESC) = 1
