-- The lines that any audit finds, with their unprintable characters escaped.
-- uses: checked_lines
SELECT *, coalesce(array_to_string([
    CASE WHEN c = chr(9) THEN '\t' WHEN c = chr(10) THEN '\n' WHEN c = chr(13) THEN '\r'
         WHEN unicode(c) < 32 OR unicode(c) BETWEEN 127 AND 160 OR unicode(c) = 173 THEN printf('\x%02x', unicode(c))
         ELSE c END
    FOR c IN regexp_extract_all(line, '(?s).')
], ''), '') AS line_content
FROM checked_lines
WHERE field_count <> 16 OR has_unknown_date OR is_marker
