-- Red-light straight-through versus right-turn violations per line.
WITH lines AS (
    SELECT source_file, line_no, any_value(report) AS report, any_value(cam_type) AS cam_type,
           any_value(report_date) AS report_date, any_value(cells) AS cells
    FROM signal_report_lines
    WHERE line_no > 1 AND report = 'straight_vs_right_turn' AND cam_type = 'RL'
    GROUP BY source_file, line_no
),
headers AS (
    SELECT source_file, any_value(cells) AS header
    FROM signal_report_lines
    WHERE line_no = 1 AND report = 'straight_vs_right_turn' AND cam_type = 'RL'
    GROUP BY source_file
)
SELECT l.source_file, l.line_no, try_strptime(CASE WHEN list_position(h.header, 'Violation Date') IS NOT NULL THEN l.cells[list_position(h.header, 'Violation Date')] END, '%b %d, %Y')::DATE AS violation_date,
       CASE WHEN list_position(h.header, 'Location') IS NOT NULL THEN l.cells[list_position(h.header, 'Location')] END AS location, TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN list_position(h.header, 'Straight Thru') IS NOT NULL THEN l.cells[list_position(h.header, 'Straight Thru')] END, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS straight_thru,
       TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN list_position(h.header, 'Right Turn') IS NOT NULL THEN l.cells[list_position(h.header, 'Right Turn')] END, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS right_turn
FROM lines l JOIN headers h USING (source_file)
