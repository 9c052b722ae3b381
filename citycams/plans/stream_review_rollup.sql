-- Running approval totals per camera type, violation day and trimmed status.
WITH r AS (
    SELECT cam_type, try_strptime(regexp_replace(regexp_replace(vio_date, ' {2,}', ' ', 'g'), '^\s+|\s+$', '', 'g'), '%b %d %Y %I:%M%p')::DATE AS vio_day, regexp_replace(review_status, '^\s+|\s+$', '', 'g') AS review_status, disapproved, approved
    FROM review_lines
)
SELECT cam_type, vio_day, review_status, coalesce(sum(disapproved), 0)::BIGINT AS disapproved,
       coalesce(sum(approved), 0)::BIGINT AS approved
FROM r
WHERE vio_day IS NOT NULL AND review_status IS NOT NULL
GROUP BY cam_type, vio_day, review_status
