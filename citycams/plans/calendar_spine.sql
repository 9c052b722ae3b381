-- Every day from the first to the last landed review day, with its month.
WITH span AS (SELECT min(report_date) AS s, max(report_date) AS e FROM review_lines),
days AS (SELECT unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS day FROM span WHERE s <= e)
SELECT day, date_trunc('month', day)::DATE AS month, strftime(day, '%B %Y') AS month_label FROM days
