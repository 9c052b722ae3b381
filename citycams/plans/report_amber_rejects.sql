-- Dated amber lines over the whole span, every location (repeats kept).
SELECT source_file, line_no, location_code, deployment_number,
       try_strptime(vio_date, '%m/%d/%Y %I:%M:%S %p') AS vio_date,
       TRY_CAST(amber_time AS DECIMAL(5,3)) AS amber_time, amber_reject_code, event_number
FROM amber_lines
WHERE try_strptime(vio_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
