-- Client-summary counts without thousands separators, as integers.
SELECT source_file, line_no, detail_count AS raw, TRY_CAST(regexp_replace(replace(detail_count, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) AS value
FROM client_summary_lines
