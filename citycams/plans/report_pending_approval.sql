-- Red-light backlog from the latest pending-approval snapshot.
WITH latest AS (
    SELECT max(report_date) AS report_date FROM signal_report_lines
    WHERE report = 'pending_client_approval' AND cam_type = 'RL'
),
current AS (
    SELECT * FROM signal_report_lines
    WHERE report = 'pending_client_approval' AND cam_type = 'RL'
      AND report_date = (SELECT report_date FROM latest)
),
lines AS (
    SELECT source_file, line_no, any_value(cells) AS cells FROM current WHERE line_no > 1 GROUP BY source_file, line_no
),
headers AS (
    SELECT source_file, any_value(cells) AS header FROM current WHERE line_no = 1 GROUP BY source_file
)
SELECT l.source_file, l.line_no, CASE WHEN list_position(h.header, 'Location') IS NOT NULL THEN l.cells[list_position(h.header, 'Location')] END AS location, TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN list_position(h.header, 'Pending') IS NOT NULL THEN l.cells[list_position(h.header, 'Pending')] END, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS pending,
       try_strptime(CASE WHEN list_position(h.header, 'Oldest Event') IS NOT NULL THEN l.cells[list_position(h.header, 'Oldest Event')] END, '%m/%d/%Y')::DATE AS oldest_event
FROM lines l JOIN headers h USING (source_file)
