-- Share of each trimmed review status per camera type and review month.
WITH c AS (
    SELECT cam_type, date_trunc('month', report_date)::DATE AS month, regexp_replace(review_status, '^\s+|\s+$', '', 'g') AS status,
           count(*) AS lines
    FROM review_lines
    GROUP BY ALL
)
SELECT cam_type, month, status, lines, (lines / sum(lines) OVER (PARTITION BY cam_type, month))::DOUBLE AS share
FROM c
