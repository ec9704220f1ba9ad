-- The yard rows with their bus number and their four clock times as timestamps of the service date.
SELECT row_id, service_date, published_at, unscheduled_po, operator_no, route, nullif(uts_depot, '') AS uts_depot,
    try_cast(regexp_extract(bus, '^ *(\d{1,9})(\.0)? *$', 1) AS bigint) AS bus_id,
    operator_no <> '' AND NOT contains(operator_no, '*') AS has_operator,
    times[1] AS pull_out, times[2] AS pull_in, times[3] AS scheduled_out, times[4] AS scheduled_in
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(clock, '([01]?\d|2[0-3]):[0-5]\d')
             THEN service_date + try_cast(clock || ':00' AS time) END
        FOR clock IN [actual_po, actual_pi, scheduled_po, scheduled_pi]
    ] AS times
    FROM yard_rows
)
