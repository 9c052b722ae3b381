-- Red-light totals of all, in-state and out-of-state vehicles.
WITH lines AS (
    SELECT source_file, line_no, any_value(report) AS report, any_value(cam_type) AS cam_type,
           any_value(report_date) AS report_date, any_value(cells) AS cells
    FROM signal_report_lines
    WHERE line_no > 1 AND report = 'in_vs_out_of_city' AND cam_type = 'RL'
    GROUP BY source_file, line_no
),
headers AS (
    SELECT source_file, any_value(cells) AS header
    FROM signal_report_lines
    WHERE line_no = 1 AND report = 'in_vs_out_of_city' AND cam_type = 'RL'
    GROUP BY source_file
)
SELECT coalesce(sum(TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN list_position(h.header, 'TCount') IS NOT NULL THEN l.cells[list_position(h.header, 'TCount')] END, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT)), 0)::BIGINT AS t_count,
       coalesce(sum(TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN list_position(h.header, 'INState') IS NOT NULL THEN l.cells[list_position(h.header, 'INState')] END, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT)), 0)::BIGINT AS in_state,
       coalesce(sum(TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN list_position(h.header, 'OutState') IS NOT NULL THEN l.cells[list_position(h.header, 'OutState')] END, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT)), 0)::BIGINT AS out_state
FROM lines l JOIN headers h USING (source_file)
