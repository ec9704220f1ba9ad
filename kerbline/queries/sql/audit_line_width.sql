-- uses: bad_lines
SELECT file_name, line_no, field_count, line_content FROM bad_lines WHERE field_count <> 16
