-- uses: parse_log_lines
SELECT *, CASE WHEN stated_bus_id IS NULL THEN 'not_stated' WHEN stated_bus_id = bus_id THEN 'agrees'
               ELSE 'differs' END AS verdict
FROM (
    SELECT file_name, first(bus_id ORDER BY line_no) AS bus_id,
        first(try_cast(regexp_extract(status, '^VehicleId= *(\d{1,9})(\.0)? *$', 1) AS bigint) ORDER BY line_no)
            FILTER (module = 'Framework' AND starts_with(status, 'VehicleId=')) AS stated_bus_id
    FROM parse_log_lines
    GROUP BY file_name
)
