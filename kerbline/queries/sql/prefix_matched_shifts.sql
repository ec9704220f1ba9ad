-- uses: parse_log_lines, sheet_rows
SELECT file_name, operator_no, row_id, logged.bus_id, listed.bus_id AS sheet_bus_id, uts_depot, pull_out, pull_in
FROM (SELECT DISTINCT file_name, bus_id, log_date FROM parse_log_lines WHERE module = 'Framework') logged
JOIN sheet_rows listed ON service_date = log_date AND starts_with(listed.bus_id::varchar, logged.bus_id::varchar)
WHERE has_operator
QUALIFY row_number() OVER (
    PARTITION BY file_name, operator_no ORDER BY service_date DESC, row_id DESC, logged.bus_id DESC
) = 1
