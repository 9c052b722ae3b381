-- Reviews, acceptances and rejections per officer and queue.
WITH officer_rows AS (
    SELECT source_file, sheet, row_no, any_value(range_start) AS range_start,
           any_value(landed_at) AS landed_at, any_value(cells) AS cells
    FROM workbook_rows
    WHERE report = 'officer_action' AND sheet = 'Officer Actions'
    GROUP BY source_file, sheet, row_no
),
officer_rows_last AS (
    SELECT source_file, sheet, max(row_no) AS last_row FROM officer_rows GROUP BY source_file, sheet
),
actions AS (
    SELECT r.source_file, r.row_no, try_strptime(cells[1], '%m/%d/%Y')::DATE AS action_date,
           cells[2] AS queue, cells[3] AS officer_name,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(cells[4], '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS reviewed, TRY_CAST(trunc(TRY_CAST(regexp_replace(cells[5], '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS accepted, TRY_CAST(trunc(TRY_CAST(regexp_replace(cells[6], '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS rejected,
           TRY_CAST(regexp_replace(cells[7], '^\s+|\s+$', '', 'g') AS DOUBLE) AS percent_accepted,
           TRY_CAST(regexp_replace(cells[9], '^\s+|\s+$', '', 'g') AS DOUBLE) AS percent_rejected
    FROM officer_rows r JOIN officer_rows_last l USING (source_file, sheet)
    WHERE r.row_no > 3 AND r.row_no < l.last_row
)
SELECT officer_name, queue, count(DISTINCT action_date) AS days, sum(reviewed)::BIGINT AS reviewed,
       sum(accepted)::BIGINT AS accepted, sum(rejected)::BIGINT AS rejected,
       CASE WHEN sum(reviewed) <> 0 THEN sum(accepted) / sum(reviewed) END::DOUBLE AS acceptance
FROM actions
GROUP BY officer_name, queue
