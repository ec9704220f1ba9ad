-- uses: bad_lines
SELECT line_content, count(*) AS occurrences, count(DISTINCT file_name) AS file_count,
    row_number() OVER (ORDER BY line_content) AS sort_no
FROM bad_lines
GROUP BY line_content
