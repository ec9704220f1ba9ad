-- uses: parse_log_lines, round_log_seconds
SELECT file_name, ts_gap AS ts, line_no, bus_id, event, application, module, lat, lon, heading, speed, status
FROM parse_log_lines JOIN round_log_seconds USING (file_name, line_no)
QUALIFY row_number() OVER (
    PARTITION BY file_name, ts_gap ORDER BY coalesce(speed = 0, false), speed NULLS LAST, line_no
) = 1
