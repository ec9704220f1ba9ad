-- uses: parse_log_lines, sheet_rows, shift_windows
SELECT file_name, bus_id, log_date,
    CASE WHEN NOT EXISTS (FROM sheet_rows WHERE service_date = log_date) THEN 'no_sheet'
         WHEN EXISTS (FROM sheet_rows s WHERE service_date = log_date AND s.bus_id = d.bus_id) THEN 'no_usable_shift'
         ELSE 'bus_not_listed' END AS reason,
    row_count
FROM (SELECT file_name, bus_id, log_date, count(*) AS row_count FROM parse_log_lines GROUP BY ALL) d
WHERE NOT EXISTS (FROM shift_windows s WHERE service_date = log_date AND s.bus_id = d.bus_id)
