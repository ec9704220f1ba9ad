-- uses: split_lines
SELECT file_name, line_no,
    CASE WHEN text LIKE '>%' THEN 'marker' WHEN text = '' THEN 'blank' WHEN len(fields) > 16 THEN 'too_wide'
         ELSE 'bad_timestamp' END AS reason,
    line
FROM split_lines
WHERE logged_at IS NULL OR len(fields) > 16
