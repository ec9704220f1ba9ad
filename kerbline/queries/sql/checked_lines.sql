-- Every log line with the three audits' verdicts.
SELECT *, len(string_split(line, '|'))::int AS field_count,
    length(line) < 10 OR NOT starts_with(line, '2024-04-') AS has_unknown_date,
    starts_with(line, '>') AS is_marker
FROM log_lines
