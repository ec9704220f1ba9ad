SELECT archive_name, CASE WHEN contains(archive_name, '240430') THEN 'kept' ELSE 'extra' END AS destination,
    octet_length(body) AS size_bytes
FROM log_archives
