-- Over-height daily self-test log.
WITH lines AS (
    SELECT source_file, line_no, any_value(report) AS report, any_value(cam_type) AS cam_type,
           any_value(report_date) AS report_date, any_value(cells) AS cells
    FROM signal_report_lines
    WHERE line_no > 1 AND report = 'daily_self_test' AND cam_type = 'OH'
    GROUP BY source_file, line_no
),
headers AS (
    SELECT source_file, any_value(cells) AS header
    FROM signal_report_lines
    WHERE line_no = 1 AND report = 'daily_self_test' AND cam_type = 'OH'
    GROUP BY source_file
)
SELECT l.source_file, l.line_no, try_strptime(CASE WHEN list_position(h.header, 'TestDate') IS NOT NULL THEN l.cells[list_position(h.header, 'TestDate')] END, '%m/%d/%Y %I:%M:%S %p') AS test_time,
       CASE WHEN list_position(h.header, 'Location') IS NOT NULL THEN l.cells[list_position(h.header, 'Location')] END AS location, CASE WHEN list_position(h.header, 'Result') IS NOT NULL THEN l.cells[list_position(h.header, 'Result')] END AS result, CASE WHEN list_position(h.header, 'Notes') IS NOT NULL THEN l.cells[list_position(h.header, 'Notes')] END AS notes
FROM lines l JOIN headers h USING (source_file)
