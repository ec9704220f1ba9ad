-- uses: split_lines, parse_log_lines, quarantined_lines
SELECT file_name,
    CASE WHEN q.reason IS NOT NULL THEN q.reason
         WHEN len(fields) < 16 THEN 'too_short'
         WHEN event IS NULL OR application IS NULL OR module IS NULL OR status IS NULL
           OR lat IS NULL OR lon IS NULL OR heading IS NULL OR speed IS NULL THEN 'missing_value'
         ELSE 'good' END AS reason,
    count(*) AS line_count, min(line_no) AS first_line_no
FROM split_lines
LEFT JOIN parse_log_lines USING (file_name, line_no)
LEFT JOIN quarantined_lines q USING (file_name, line_no)
GROUP BY 1, 2
