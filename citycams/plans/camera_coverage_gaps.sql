-- Runs of days without traffic inside each camera's active span.
WITH matrix_rows AS (
    SELECT source_file, sheet, row_no, any_value(range_start) AS range_start,
           any_value(range_end) AS range_end, any_value(landed_at) AS landed_at, any_value(cells) AS cells
    FROM workbook_rows
    WHERE report = 'traffic_events' AND row_no >= 4
    GROUP BY source_file, sheet, row_no
),
matrix AS (
    SELECT source_file, row_no, landed_at, cells, range_start,
           unnest(range(0, greatest(datediff('day', range_start, range_end) + 1, 0))) AS k
    FROM matrix_rows
),
matrix_days AS (
    SELECT source_file, row_no, landed_at, cells, (range_start + k::INTEGER) AS day, cells[5 + k] AS raw_count
    FROM matrix
),
speed AS (
    SELECT 'speed' AS feed, 1 AS priority, source_file, landed_at,
           regexp_replace(cells[1], '^\s+|\s+$', '', 'g') AS location_code, day AS date, TRY_CAST(trunc(TRY_CAST(regexp_replace(raw_count, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS count, row_no AS line_no
    FROM matrix_days
    WHERE TRY_CAST(trunc(TRY_CAST(regexp_replace(raw_count, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) IS NOT NULL
),
signal_lines AS (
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
),
ranked AS (
    SELECT * FROM speed UNION ALL SELECT * FROM signal
),
traffic AS (
    SELECT location_code, date, count
    FROM ranked
    WHERE location_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_code, date
                               ORDER BY priority DESC, landed_at DESC, source_file DESC, line_no DESC) = 1
),
ordered AS (
    SELECT location_code, date, lag(date) OVER (PARTITION BY location_code ORDER BY date) AS prev
    FROM traffic
)
SELECT location_code, (prev + 1) AS gap_start, (date - 1) AS gap_end, (datediff('day', prev, date) - 1)::INTEGER AS days
FROM ordered
WHERE datediff('day', prev, date) > 1
