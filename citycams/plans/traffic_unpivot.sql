-- One count per workbook row and day; empty cells give no row.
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
)
SELECT source_file, line_no AS row_no, location_code, date, count FROM speed
