-- The data rows of every exported file, each with its cells and the names in its file's header.
SELECT folder, file_name, row_no, header, string_split(line, ',') AS cells
FROM (
    SELECT folder, file_name, string_split(lines[1], ',') AS header,
        unnest(lines[2:]) AS line, generate_subscripts(lines[2:], 1) AS row_no
    FROM (SELECT *, [line FOR line IN string_split_regex(body, '\r?\n') IF line <> ''] AS lines FROM export_files)
)
