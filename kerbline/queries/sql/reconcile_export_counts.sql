-- uses: export_shapes
SELECT CASE WHEN folder IS NULL THEN 'total' WHEN file_name IS NULL THEN 'folder' ELSE 'file' END AS grain,
    folder, file_name, count(*) AS file_count, sum(data_rows)::bigint AS row_count,
    min(width) AS min_columns, max(width) AS max_columns
FROM export_shapes
GROUP BY ROLLUP (folder, file_name)
