-- Signal traffic lines with a readable date and count.
WITH signal_lines AS (
    SELECT source_file, line_no, any_value(cam_type) AS cam_type, any_value(report_date) AS report_date,
           any_value(landed_at) AS landed_at, any_value(location_code) AS location_code,
           any_value(ddate) AS ddate, any_value(veh_pass) AS veh_pass
    FROM signal_traffic_lines
    GROUP BY source_file, line_no
),
signal AS (
    SELECT 'signal' AS feed, 2 AS priority, source_file, landed_at,
           regexp_replace(location_code, '^\s+|\s+$', '', 'g') AS location_code, coalesce(try_strptime(ddate, '%b %d, %Y'), try_strptime(ddate, '%m/%d/%Y'))::DATE AS date, TRY_CAST(trunc(TRY_CAST(regexp_replace(veh_pass, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS count, line_no
    FROM signal_lines
    WHERE coalesce(try_strptime(ddate, '%b %d, %Y'), try_strptime(ddate, '%m/%d/%Y'))::DATE IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(regexp_replace(veh_pass, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) IS NOT NULL
)
SELECT source_file, line_no, location_code, date, count FROM signal
