-- The number of data rows and of header cells of every exported file.
SELECT folder, file_name, len(lines[2:]) AS data_rows, coalesce(len(string_split(lines[1], ',')), 0)::int AS width
FROM (SELECT *, [line FOR line IN string_split_regex(body, '\r?\n') IF line <> ''] AS lines FROM export_files)
