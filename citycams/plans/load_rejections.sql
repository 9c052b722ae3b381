-- Rejections fact: one row per day and trimmed reason, latest landing winning.
WITH reject_rows AS (
    SELECT source_file, sheet, row_no, any_value(range_start) AS range_start,
           any_value(landed_at) AS landed_at, any_value(cells) AS cells
    FROM workbook_rows
    WHERE report = 'officer_action' AND sheet = 'Reject Reason Summary'
    GROUP BY source_file, sheet, row_no
),
reject_rows_last AS (
    SELECT source_file, sheet, max(row_no) AS last_row FROM reject_rows GROUP BY source_file, sheet
),
headers AS (
    SELECT source_file, sheet,
           list_position(any_value(cells), 'Reject Reason Factors') AS p_reason,
           list_position(any_value(cells), 'PD Review') AS p_pd,
           list_position(any_value(cells), 'Supervisor Review') AS p_sup,
           list_position(any_value(cells), 'Total Count') AS p_total
    FROM reject_rows WHERE row_no = 2 GROUP BY source_file, sheet
),
reasons AS (
    SELECT r.source_file, r.row_no, r.landed_at, r.range_start AS date,
           CASE WHEN h.p_reason IS NOT NULL THEN r.cells[h.p_reason] END AS reject_reason_factors,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN h.p_pd IS NOT NULL THEN r.cells[h.p_pd] END, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS pd_review,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN h.p_sup IS NOT NULL THEN r.cells[h.p_sup] END, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS supervisor_review,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN h.p_total IS NOT NULL THEN r.cells[h.p_total] END, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS total_count
    FROM reject_rows r
    JOIN reject_rows_last l USING (source_file, sheet)
    JOIN headers h USING (source_file, sheet)
    WHERE r.row_no > 2 AND r.row_no < l.last_row
),
rejections AS (
    SELECT date, regexp_replace(reject_reason_factors, '^\s+|\s+$', '', 'g') AS reject_reason, pd_review, supervisor_review, total_count AS total
    FROM reasons
    WHERE reject_reason_factors IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, regexp_replace(reject_reason_factors, '^\s+|\s+$', '', 'g')
                               ORDER BY landed_at DESC, source_file DESC, row_no DESC) = 1
)
SELECT * FROM rejections
