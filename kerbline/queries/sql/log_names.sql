-- Every log name that occurs at any stage, with its bus and day.
SELECT DISTINCT name, try_cast(name[11:17] AS bigint) AS bus_id,
    try_strptime('20' || name[18:23], '%Y%m%d')::date AS log_date
FROM (
    SELECT archive_name AS name FROM log_archives
    UNION SELECT file_name FROM log_lines
    UNION SELECT file_name FROM export_files
)
WHERE regexp_matches(name, '^OnboardLog\d{13}(\D|$)') AND log_date IS NOT NULL
