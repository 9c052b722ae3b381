-- Approvals by review queue, both camera types, every day and location.
WITH lines AS (
    SELECT source_file, line_no, any_value(report) AS report, any_value(cam_type) AS cam_type,
           any_value(report_date) AS report_date, any_value(cells) AS cells
    FROM signal_report_lines
    WHERE line_no > 1 AND report = 'approval_by_queue'
    GROUP BY source_file, line_no
),
headers AS (
    SELECT source_file, any_value(cells) AS header
    FROM signal_report_lines
    WHERE line_no = 1 AND report = 'approval_by_queue'
    GROUP BY source_file
)
SELECT l.source_file, l.line_no, l.cam_type, try_strptime(CASE WHEN list_position(h.header, 'Review Date') IS NOT NULL THEN l.cells[list_position(h.header, 'Review Date')] END, '%b %d, %Y')::DATE AS review_date,
       CASE WHEN list_position(h.header, 'Location') IS NOT NULL THEN l.cells[list_position(h.header, 'Location')] END AS location, CASE WHEN list_position(h.header, 'Queue') IS NOT NULL THEN l.cells[list_position(h.header, 'Queue')] END AS queue,
       TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN list_position(h.header, 'Approved') IS NOT NULL THEN l.cells[list_position(h.header, 'Approved')] END, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS approved, TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN list_position(h.header, 'Rejected') IS NOT NULL THEN l.cells[list_position(h.header, 'Rejected')] END, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS rejected
FROM lines l JOIN headers h USING (source_file)
