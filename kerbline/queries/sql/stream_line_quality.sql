-- uses: checked_lines
SELECT date_trunc('hour', arrived_at) AS arrival_hour, bus, count(*) AS line_count,
    count(*) FILTER (field_count <> 16) AS wrong_width,
    count(*) FILTER (has_unknown_date) AS unknown_date,
    count(*) FILTER (is_marker) AS marker_lines,
    count(*) FILTER (field_count <> 16 OR has_unknown_date OR is_marker) AS bad_lines
FROM checked_lines
GROUP BY ALL
