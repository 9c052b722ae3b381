-- Every report line as (column, value) pairs named by its own file's header.
WITH lines AS (
    SELECT source_file, line_no, any_value(report) AS report, any_value(cam_type) AS cam_type,
           any_value(report_date) AS report_date, any_value(cells) AS cells
    FROM signal_report_lines
    WHERE line_no > 1
    GROUP BY source_file, line_no
),
headers AS (
    SELECT source_file, any_value(cells) AS header FROM signal_report_lines WHERE line_no = 1 GROUP BY source_file
),
pairs AS (
    SELECT l.report, l.cam_type, l.report_date, l.source_file, l.line_no, h.header, l.cells,
           unnest(generate_series(1, len(h.header))) AS i
    FROM lines l JOIN headers h USING (source_file)
)
SELECT report, cam_type, report_date, source_file, line_no, header[i] AS "column", cells[i] AS value FROM pairs
