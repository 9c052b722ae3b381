-- Red-light passes per line, every day and location.
WITH signal_lines AS (
    SELECT source_file, line_no, any_value(cam_type) AS cam_type, any_value(report_date) AS report_date,
           any_value(landed_at) AS landed_at, any_value(location_code) AS location_code,
           any_value(ddate) AS ddate, any_value(veh_pass) AS veh_pass
    FROM signal_traffic_lines
    GROUP BY source_file, line_no
)
SELECT source_file, line_no, location_code AS i_location_code, coalesce(try_strptime(ddate, '%b %d, %Y'), try_strptime(ddate, '%m/%d/%Y'))::DATE AS ddate, TRY_CAST(trunc(TRY_CAST(regexp_replace(veh_pass, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS veh_pass
FROM signal_lines
WHERE cam_type = 'RL'
  AND coalesce(try_strptime(ddate, '%b %d, %Y'), try_strptime(ddate, '%m/%d/%Y')) IS NOT NULL
