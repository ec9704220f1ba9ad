-- uses: parse_log_lines
WITH candidates AS (
    SELECT file_name, line_no, logged_at, date_trunc('second', logged_at) AS cut,
        cut + to_seconds((millisecond(logged_at) % 1000 + second(logged_at) % 2 > 500)::int) AS near
    FROM parse_log_lines
), all_but_last AS (
    SELECT *,
        CASE WHEN lag(cut) OVER log IS NULL OR lead(cut) OVER log = cut THEN cut
             WHEN lead(cut) OVER log IS NOT NULL THEN near END AS lookahead,
        CASE WHEN lag(cut) OVER log IS NULL OR lead(cut) OVER log IN (cut, cut + INTERVAL 1 SECOND) THEN cut
             WHEN lead(cut) OVER log IS NOT NULL THEN near END AS gap
    FROM candidates
    WINDOW log AS (PARTITION BY file_name ORDER BY line_no)
)
SELECT file_name, line_no, logged_at, near AS ts_nearest,
    coalesce(lookahead, CASE WHEN lag(lookahead) OVER log = cut THEN near ELSE cut END) AS ts_lookahead,
    coalesce(gap, CASE WHEN lag(gap) OVER log = cut THEN near ELSE cut END) AS ts_gap
FROM all_but_last
WINDOW log AS (PARTITION BY file_name ORDER BY line_no)
