-- Client-summary lines of both signal camera types, stamped with their day.
SELECT source_file, line_no, cam_type, report_date AS date, locations, detail_count, i_order_by, vc_description
FROM client_summary_lines WHERE cam_type IN ('RL', 'OH')
