-- uses: parse_log_lines
WITH gaps AS (
    SELECT bus_id, logged_at, logged_at - lag(logged_at) OVER (PARTITION BY bus_id ORDER BY logged_at) AS gap
    FROM parse_log_lines
    WHERE bus_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECOND) OVER (PARTITION BY bus_id ORDER BY logged_at) AS session_no
    FROM gaps
)
SELECT bus_id, min(logged_at) AS start_ts, max(logged_at) AS end_ts, count(*) AS record_count
FROM numbered
GROUP BY bus_id, session_no
