-- Every log line with its fields, and its timestamp if it has a real one.
SELECT *,
    CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d') AND fields[1] >= '0001'
          AND regexp_full_match(fields[2], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}')
         THEN try_cast(fields[1] || ' ' || fields[2] AS timestamp) END AS logged_at
FROM (
    SELECT *, string_split(text, '|') AS fields
    FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM log_lines)
)
