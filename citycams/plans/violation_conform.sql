-- Signal client-summary lines mapped to violation rows (repeats kept).
WITH signal_typed AS (
    SELECT report_date AS date,
           CASE WHEN locations = 'All Locations' THEN 0
                ELSE TRY_CAST(nullif(regexp_extract(locations, '^([0-9]+)', 1), '') AS BIGINT) END AS code,
           CASE i_order_by
                WHEN '1- In Process' THEN 1
                WHEN '2- Vendor/City Non Violations' THEN 2
                WHEN '3- Vendor/City Rejects(Controllable)' THEN 3
                WHEN '4- Vendor/City Rejects(Uncontrollable)' THEN 4
                WHEN '5- Violations Mailed' THEN 5 END AS violation_cat,
           vc_description AS details,
           TRY_CAST(replace(detail_count, ',', '') AS INTEGER) AS count,
           landed_at, source_file, line_no
    FROM client_summary_lines
),
signal AS (
    SELECT source_file, line_no, date, code::VARCHAR AS location_code, count, violation_cat, details
    FROM signal_typed
    WHERE code IS NOT NULL AND code <> 0 AND violation_cat IS NOT NULL
      AND details IS NOT NULL AND count IS NOT NULL
)
SELECT * FROM signal
