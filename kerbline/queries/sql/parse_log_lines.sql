-- uses: split_lines
SELECT file_name, line_no,
    try_cast(regexp_extract(bus, '^ *(\d{1,9})(\.0)? *$', 1) AS bigint) AS bus_id,
    logged_at::date AS log_date, logged_at,
    nullif(fields[3], '') AS event, nullif(fields[4], '') AS application, nullif(fields[5], '') AS module,
    numbers[1] AS lat, numbers[2] AS lon, numbers[3] AS heading, numbers[4] AS speed,
    nullif(fields[16], '') AS status
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(field, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') AND isfinite(try_cast(field AS double))
             THEN try_cast(field AS double) END
        FOR field IN fields[6:9]
    ] AS numbers
    FROM split_lines
    WHERE logged_at IS NOT NULL AND len(fields) <= 16
)
