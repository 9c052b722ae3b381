-- Red-light approvals per violation day and trimmed review status, all review days.
WITH r AS (
    SELECT try_strptime(regexp_replace(regexp_replace(vio_date, ' {2,}', ' ', 'g'), '^\s+|\s+$', '', 'g'), '%b %d %Y %I:%M%p')::DATE AS vio_day, regexp_replace(review_status, '^\s+|\s+$', '', 'g') AS review_status, disapproved, approved
    FROM review_lines
    WHERE cam_type = 'RL'
)
SELECT vio_day, review_status, coalesce(sum(disapproved), 0)::BIGINT AS disapproved,
       coalesce(sum(approved), 0)::BIGINT AS approved
FROM r
WHERE vio_day IS NOT NULL AND review_status IS NOT NULL
GROUP BY vio_day, review_status
