-- uses: split_lines
SELECT file_name, count(*) AS record_count,
    count(*) FILTER (copy_no = 1) AS original_count,
    count(*) FILTER (copy_no > 1 AND origin = file_name) AS repeated_count,
    count(*) FILTER (origin <> file_name) AS resent_count,
    min(origin) FILTER (origin <> file_name) AS source_file
FROM (
    SELECT file_name, row_number() OVER copies AS copy_no, first_value(file_name) OVER copies AS origin
    FROM split_lines
    WHERE logged_at IS NOT NULL AND len(fields) <= 16
    WINDOW copies AS (PARTITION BY bus, text ORDER BY arrived_at, file_name, line_no)
)
GROUP BY file_name
