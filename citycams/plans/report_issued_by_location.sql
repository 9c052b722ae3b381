-- Red-light violations issued and paid per location.
WITH lines AS (
    SELECT source_file, line_no, any_value(report) AS report, any_value(cam_type) AS cam_type,
           any_value(report_date) AS report_date, any_value(cells) AS cells
    FROM signal_report_lines
    WHERE line_no > 1 AND report = 'issued_by_location' AND cam_type = 'RL'
    GROUP BY source_file, line_no
),
headers AS (
    SELECT source_file, any_value(cells) AS header
    FROM signal_report_lines
    WHERE line_no = 1 AND report = 'issued_by_location' AND cam_type = 'RL'
    GROUP BY source_file
)
SELECT CASE WHEN list_position(h.header, 'Location') IS NOT NULL THEN l.cells[list_position(h.header, 'Location')] END AS location,
       sum(coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN list_position(h.header, 'Issued') IS NOT NULL THEN l.cells[list_position(h.header, 'Issued')] END, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT), 0))::BIGINT AS issued,
       sum(coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN list_position(h.header, 'Paid') IS NOT NULL THEN l.cells[list_position(h.header, 'Paid')] END, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT), 0))::BIGINT AS paid
FROM lines l JOIN headers h USING (source_file)
GROUP BY 1
