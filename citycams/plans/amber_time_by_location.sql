-- Amber-reject statistics per location and reject code.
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
amber AS (
    SELECT event_number, location_code, deployment_no, violation_date, amber_time, amber_reject_code
    FROM conformed
    WHERE event_number IS NOT NULL AND deployment_no IS NOT NULL
      AND violation_date IS NOT NULL AND amber_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_number
                               ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT location_code, amber_reject_code, count(*) AS events, min(amber_time) AS min_amber,
       max(amber_time) AS max_amber, sum(amber_time)::DOUBLE / count(*) AS avg_amber,
       min(violation_date) AS first_event, max(violation_date) AS last_event
FROM amber
GROUP BY location_code, amber_reject_code
