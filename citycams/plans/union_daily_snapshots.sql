-- Every signal traffic line with its file's request day.
SELECT report_date AS request_day, source_file, line_no, location_code, ddate, veh_pass
FROM signal_traffic_lines
