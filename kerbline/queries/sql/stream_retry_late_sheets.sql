-- uses: parse_log_lines, shift_windows
SELECT file_name, d.bus_id, log_date, arrived_at,
    count(published_at) AS shift_count, count(*) FILTER (published_at > arrived_at) AS late_shifts,
    CASE WHEN shift_count = 0 THEN 'waiting' WHEN late_shifts > 0 THEN 'retried' ELSE 'on_time' END AS outcome,
    CASE WHEN shift_count > 0 THEN greatest(arrived_at, max(published_at)) END AS complete_at
FROM (SELECT DISTINCT file_name, bus_id, log_date FROM parse_log_lines) d
JOIN (SELECT file_name, max(arrived_at) AS arrived_at FROM log_lines GROUP BY file_name) USING (file_name)
LEFT JOIN (SELECT s.*, published_at FROM shift_windows s JOIN yard_rows USING (row_id)) s
  ON s.bus_id = d.bus_id AND service_date = log_date
GROUP BY 1, 2, 3, 4
