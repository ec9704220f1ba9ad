-- uses: export_shapes
SELECT file_name, b.data_rows AS baseline_rows, c.data_rows AS candidate_rows,
    b.width AS baseline_columns, c.width AS candidate_columns,
    CASE WHEN c.folder IS NULL THEN 'only_baseline' WHEN b.folder IS NULL THEN 'only_candidate'
         WHEN b.data_rows = c.data_rows AND c.width = b.width + 15 THEN 'same' ELSE 'shape_differs' END AS verdict
FROM (FROM export_shapes WHERE folder = 'Baseline') b
FULL JOIN (FROM export_shapes WHERE folder = 'Candidate') c USING (file_name)
