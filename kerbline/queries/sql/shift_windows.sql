-- uses: sheet_rows
SELECT row_id, service_date, bus_id, operator_no, route, uts_depot,
    pull_out, pull_in + to_days((pull_in < pull_out)::int) AS pull_in,
    scheduled_out, scheduled_in + to_days(coalesce(scheduled_in < scheduled_out, false)::int) AS scheduled_in
FROM sheet_rows s
WHERE unscheduled_po IS DISTINCT FROM 'X' AND has_operator AND route <> ''
  AND bus_id IS NOT NULL AND s.pull_out IS NOT NULL AND s.pull_in IS NOT NULL
