-- uses: parse_log_lines, shift_windows
WITH positioned AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY service_date, row_id) AS place
    FROM (SELECT DISTINCT file_name, bus_id, log_date AS service_date FROM parse_log_lines)
    JOIN shift_windows USING (bus_id, service_date)
), firsts AS (
    SELECT *, min(place) OVER (PARTITION BY file_name, operator_no) AS operator_place,
        min(place) OVER (PARTITION BY file_name, operator_no, route) AS route_place
    FROM positioned
)
SELECT file_name, row_id,
    (row_number() OVER (PARTITION BY file_name ORDER BY operator_place, route_place, place))::int AS trip_no,
    service_date, bus_id, operator_no, route, uts_depot, pull_out, pull_in
FROM firsts
