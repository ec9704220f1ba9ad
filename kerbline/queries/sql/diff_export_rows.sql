-- uses: export_texts
WITH seconds AS (
    SELECT folder, file_name, ts AS date_time, speed, [lat, lon, heading, speed, acceleration] AS compared
    FROM export_texts WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, file_name, ts ORDER BY row_no) = 1
)
SELECT file_name, date_time,
    CASE WHEN c.folder IS NULL THEN 'removed' WHEN b.folder IS NULL THEN 'added' ELSE 'changed' END AS difference,
    b.speed AS baseline_speed, c.speed AS candidate_speed
FROM (FROM seconds WHERE folder = 'Baseline') b
FULL JOIN (FROM seconds WHERE folder = 'Candidate') c USING (file_name, date_time)
WHERE b.compared IS DISTINCT FROM c.compared AND file_name IN (
    SELECT file_name FROM export_files WHERE folder = 'Baseline'
    INTERSECT SELECT file_name FROM export_files WHERE folder = 'Candidate'
)
