-- uses: parse_log_lines, shift_windows
WITH heard AS (
    SELECT row_id, file_name, date_trunc('second', logged_at) AS ts
    FROM shift_windows JOIN parse_log_lines USING (bus_id)
    WHERE date_trunc('second', logged_at) BETWEEN pull_out AND pull_in
), silences AS (
    SELECT row_id, date_diff('second', lag(ts) OVER (PARTITION BY row_id ORDER BY ts), ts) AS silence
    FROM (SELECT row_id, ts FROM heard UNION ALL SELECT row_id, unnest([pull_out, pull_in]) FROM shift_windows)
)
SELECT row_id, bus_id, date_diff('second', pull_out, pull_in) AS shift_seconds,
    (SELECT count(DISTINCT ts) FROM heard WHERE row_id = s.row_id) AS logged_seconds,
    (SELECT count(DISTINCT file_name) FROM heard WHERE row_id = s.row_id) AS file_count,
    (SELECT max(silence) FROM silences WHERE row_id = s.row_id) AS longest_silence
FROM shift_windows s
