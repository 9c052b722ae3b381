-- Files, lines and landing times per feed and report day, with a late flag.
WITH allfeeds AS (
    SELECT 'review_lines' AS feed, report_date AS report_day, source_file, landed_at FROM review_lines
    UNION ALL SELECT 'lane_lines', report_date, source_file, landed_at FROM lane_lines
    UNION ALL SELECT 'amber_lines', report_date, source_file, landed_at FROM amber_lines
    UNION ALL SELECT 'client_summary_lines', report_date, source_file, landed_at FROM client_summary_lines
    UNION ALL SELECT 'signal_traffic_lines', report_date, source_file, landed_at FROM signal_traffic_lines
    UNION ALL SELECT 'ledger_lines', try_strptime(regexp_replace(ledger_posting_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y')::DATE, source_file, landed_at FROM ledger_lines
)
SELECT feed, report_day, count(DISTINCT source_file) AS files, count(*) AS lines,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       max(landed_at) > report_day::TIMESTAMP + INTERVAL 2 DAY AS late
FROM allfeeds
GROUP BY feed, report_day
