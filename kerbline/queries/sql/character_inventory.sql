SELECT unicode(c) AS code_point, count(*) AS occurrences, count(DISTINCT file_name) AS file_count
FROM (SELECT file_name, unnest(regexp_extract_all(line, '(?s).')) AS c FROM log_lines)
GROUP BY ALL
