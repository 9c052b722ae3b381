-- Days of March to June 28 2023 without a review report landed before May 15.
WITH spine AS (
    SELECT unnest(generate_series(DATE '2023-03-01', DATE '2023-06-28', INTERVAL 1 DAY))::DATE AS day
),
present AS (
    SELECT DISTINCT report_date AS day FROM review_lines
    WHERE landed_at < TIMESTAMP '2023-05-15' AND report_date IS NOT NULL
)
SELECT day FROM spine WHERE day NOT IN (SELECT day FROM present)
