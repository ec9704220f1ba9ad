-- uses: compare_export_folders
SELECT count(baseline_rows) AS baseline_files, count(candidate_rows) AS candidate_files,
    baseline_files = candidate_files AS file_counts_equal,
    count(*) = least(baseline_files, candidate_files) AS name_lists_equal,
    count(*) FILTER (verdict = 'shape_differs') AS differing_shapes
FROM compare_export_folders
