-- Red-light client-summary rows followed by over-height rows, repeats kept.
SELECT cam_type, report_date, source_file, line_no, locations, detail_count, i_order_by, vc_description
FROM client_summary_lines WHERE cam_type = 'RL'
UNION ALL
SELECT cam_type, report_date, source_file, line_no, locations, detail_count, i_order_by, vc_description
FROM client_summary_lines WHERE cam_type = 'OH'
