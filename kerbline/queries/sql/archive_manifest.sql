-- uses: log_names
SELECT archive_name, bus_id, bus_id % 10000 AS short_bus_id, bus_id <> short_bus_id AS digits_lost, log_date,
    (modified_at::date - log_date)::int AS delay_days, ceil(octet_length(body) / 1024)::bigint AS size_kb
FROM log_archives LEFT JOIN log_names ON name = archive_name
