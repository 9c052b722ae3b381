-- Amber lines checked against the warehouse's types, not-null rules and lengths.
WITH conformed AS (
    SELECT source_file, line_no, landed_at,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(location_code, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT)::VARCHAR AS location_code,
           TRY_CAST(CASE WHEN regexp_matches(deployment_number, '^\s*[+-]?[0-9]+\s*$') THEN deployment_number END AS INTEGER) AS deployment_no,
           try_strptime(vio_date, '%m/%d/%Y %I:%M:%S %p') AS violation_date,
           TRY_CAST(amber_time AS DECIMAL(5,3)) AS amber_time,
           amber_reject_code,
           TRY_CAST(CASE WHEN regexp_matches(event_number, '^\s*[+-]?[0-9]+\s*$') THEN event_number END AS BIGINT) AS event_number
    FROM amber_lines
),
checked AS (
    SELECT source_file, line_no,
           list_filter([
               CASE WHEN deployment_no IS NULL THEN 'deployment_no' END,
               CASE WHEN violation_date IS NULL THEN 'violation_date' END,
               CASE WHEN amber_time IS NULL THEN 'amber_time' END,
               CASE WHEN event_number IS NULL OR event_number NOT BETWEEN -2147483648 AND 2147483647
                    THEN 'event_number' END,
               CASE WHEN length(location_code) > 100 THEN 'location_code' END,
               CASE WHEN length(amber_reject_code) > 100 THEN 'amber_reject_code' END
           ], lambda x: x IS NOT NULL) AS failed
    FROM conformed
)
SELECT source_file, line_no, len(failed) = 0 AS valid, failed FROM checked
