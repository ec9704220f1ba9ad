-- uses: bad_lines
SELECT file_name, line_no, line_content FROM bad_lines WHERE has_unknown_date
