-- uses: archive_manifest
SELECT DISTINCT archive_name, list_depot, bus_id, log_date, size_kb, modified_at
FROM archive_manifest
JOIN log_archives USING (archive_name)
JOIN fleet_lists ON bus_id = try_cast(regexp_extract(bus, '^ *(\d{1,9})(\.0)? *$', 1) AS bigint)
WHERE log_date BETWEEN '2024-04-24' AND '2024-04-30'
