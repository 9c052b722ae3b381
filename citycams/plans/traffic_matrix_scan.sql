-- Traffic workbook rows from row 4: one row per camera row and day of the
-- file's range, with the raw count text found at cell 5 + day offset.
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
)
SELECT source_file, row_no, day, cells[1] AS location_code, cells[2] AS description,
       cells[3] AS first_traf_evt, cells[4] AS last_traf_evt, raw_count
FROM matrix_days
