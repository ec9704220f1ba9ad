-- uses: split_lines
SELECT file_name,
    CASE WHEN reason IS NOT NULL THEN 'failed' WHEN wide > 0 THEN 'warned' ELSE 'ok' END AS outcome, reason,
    CASE reason WHEN 'layout' THEN first_line WHEN 'timestamp' THEN first_bad_time END AS error_line_no,
    coalesce(wide, 0) AS wide_lines
FROM (
    SELECT *, CASE WHEN first_line IS NULL THEN 'no_data' WHEN first_width <> 16 THEN 'layout'
                   WHEN first_bad_time IS NOT NULL THEN 'timestamp' END AS reason
    FROM (SELECT DISTINCT file_name FROM log_lines)
    LEFT JOIN (
        SELECT file_name, min(line_no) AS first_line, arg_min(len(fields), line_no) AS first_width,
            min(line_no) FILTER (len(fields) <= 16 AND fields[1] <> '' AND fields[2] <> '' AND logged_at IS NULL)
                AS first_bad_time,
            count(*) FILTER (len(fields) > 16) AS wide
        FROM split_lines
        WHERE text <> '' AND text NOT LIKE '>%'
        GROUP BY file_name
    ) USING (file_name)
)
