-- Every amber line renamed and typed (repeats kept).
WITH conformed AS (
    SELECT source_file, line_no, landed_at,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(location_code, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT)::VARCHAR AS location_code,
           TRY_CAST(CASE WHEN regexp_matches(deployment_number, '^\s*[+-]?[0-9]+\s*$') THEN deployment_number END AS INTEGER) AS deployment_no,
           try_strptime(vio_date, '%m/%d/%Y %I:%M:%S %p') AS violation_date,
           TRY_CAST(amber_time AS DECIMAL(5,3)) AS amber_time,
           amber_reject_code,
           TRY_CAST(CASE WHEN regexp_matches(event_number, '^\s*[+-]?[0-9]+\s*$') THEN event_number END AS BIGINT) AS event_number
    FROM amber_lines
)
SELECT source_file, line_no, location_code, deployment_no, violation_date, amber_time, amber_reject_code, event_number
FROM conformed
