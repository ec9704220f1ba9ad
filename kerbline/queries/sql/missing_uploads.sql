-- uses: shift_windows, log_names
SELECT *, (SELECT max(log_date) FROM log_names WHERE bus_id = d.bus_id AND log_date < service_date) AS last_seen
FROM (SELECT bus_id, service_date, count(*) AS shift_count FROM shift_windows GROUP BY ALL) d
WHERE NOT EXISTS (FROM log_names WHERE bus_id = d.bus_id AND log_date = service_date)
