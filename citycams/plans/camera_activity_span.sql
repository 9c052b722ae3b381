-- First and last active day per camera: traffic days when the camera has any,
-- else violation days.
WITH lane AS (
    SELECT source_file, line_no, any_value(report_date) AS report_date,
           any_value(landed_at) AS landed_at, any_value(line) AS line
    FROM lane_lines
    WHERE line_no >= 3
    GROUP BY source_file, line_no
),
lane_fields AS (
    SELECT *, string_split(replace(line, ',', ''), chr(9)) AS f FROM lane
),
lane_typed AS (
    SELECT source_file, line_no, report_date, landed_at,
           regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS code,
           coalesce(TRY_CAST(f[7] AS BIGINT), 0) AS non_events,
           coalesce(TRY_CAST(f[8] AS BIGINT), 0) AS controllable,
           coalesce(TRY_CAST(f[9] AS BIGINT), 0) AS uncontrollable,
           coalesce(TRY_CAST(f[10] AS BIGINT), 0) AS pd_non_events,
           coalesce(TRY_CAST(f[11] AS BIGINT), 0) AS pd_controllable,
           coalesce(TRY_CAST(f[12] AS BIGINT), 0) AS pd_uncontrollable,
           coalesce(TRY_CAST(f[13] AS BIGINT), 0) AS events_still_in_wf,
           coalesce(TRY_CAST(f[15] AS BIGINT), 0) AS citations_issued,
           coalesce(TRY_CAST(f[16] AS BIGINT), 0) AS nov_issued,
           coalesce(TRY_CAST(f[17] AS BIGINT), 0) AS warning_issued
    FROM lane_fields
    WHERE len(f) >= 18
),
speed_file AS (
    SELECT source_file, report_date, code, max(landed_at) AS landed_at, min(line_no) AS line_no,
           sum(non_events) AS non_events,
           sum(controllable) AS controllable,
           sum(uncontrollable) AS uncontrollable,
           sum(pd_non_events) AS pd_non_events,
           sum(pd_controllable) AS pd_controllable,
           sum(pd_uncontrollable) AS pd_uncontrollable,
           sum(events_still_in_wf) AS events_still_in_wf,
           sum(citations_issued) AS citations_issued,
           sum(nov_issued) AS nov_issued,
           sum(warning_issued) AS warning_issued
    FROM lane_typed
    WHERE code IS NOT NULL AND code <> ''
    GROUP BY source_file, report_date, code
),
speed AS (
    SELECT report_date AS date, code AS location_code, 1 AS violation_cat, 'Events still in WF' AS details, events_still_in_wf::INTEGER AS count, 1 AS priority, landed_at, source_file, line_no FROM speed_file
    UNION ALL
    SELECT report_date AS date, code AS location_code, 2 AS violation_cat, 'Non Events' AS details, non_events::INTEGER AS count, 1 AS priority, landed_at, source_file, line_no FROM speed_file
    UNION ALL
    SELECT report_date AS date, code AS location_code, 2 AS violation_cat, 'PD Non Events' AS details, pd_non_events::INTEGER AS count, 1 AS priority, landed_at, source_file, line_no FROM speed_file
    UNION ALL
    SELECT report_date AS date, code AS location_code, 3 AS violation_cat, 'Controllable' AS details, controllable::INTEGER AS count, 1 AS priority, landed_at, source_file, line_no FROM speed_file
    UNION ALL
    SELECT report_date AS date, code AS location_code, 3 AS violation_cat, 'PD Controllable' AS details, pd_controllable::INTEGER AS count, 1 AS priority, landed_at, source_file, line_no FROM speed_file
    UNION ALL
    SELECT report_date AS date, code AS location_code, 4 AS violation_cat, 'Uncontrollable' AS details, uncontrollable::INTEGER AS count, 1 AS priority, landed_at, source_file, line_no FROM speed_file
    UNION ALL
    SELECT report_date AS date, code AS location_code, 4 AS violation_cat, 'PD Uncontrollable' AS details, pd_uncontrollable::INTEGER AS count, 1 AS priority, landed_at, source_file, line_no FROM speed_file
    UNION ALL
    SELECT report_date AS date, code AS location_code, 5 AS violation_cat, 'Citations Issued' AS details, citations_issued::INTEGER AS count, 1 AS priority, landed_at, source_file, line_no FROM speed_file
    UNION ALL
    SELECT report_date AS date, code AS location_code, 5 AS violation_cat, 'Nov Issued' AS details, nov_issued::INTEGER AS count, 1 AS priority, landed_at, source_file, line_no FROM speed_file
    UNION ALL
    SELECT report_date AS date, code AS location_code, 5 AS violation_cat, 'Warning Issued' AS details, warning_issued::INTEGER AS count, 1 AS priority, landed_at, source_file, line_no FROM speed_file
),
signal_typed AS (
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
    SELECT date, code::VARCHAR AS location_code, violation_cat, details, count,
           2 AS priority, landed_at, source_file, line_no
    FROM signal_typed
    WHERE code IS NOT NULL AND code <> 0 AND violation_cat IS NOT NULL
      AND details IS NOT NULL AND count IS NOT NULL
),
ranked AS (
    SELECT * FROM speed UNION ALL SELECT * FROM signal
),
violations AS (
    SELECT date, location_code, violation_cat, details, count
    FROM ranked
    QUALIFY row_number() OVER (
        PARTITION BY date, location_code, violation_cat, details
        ORDER BY priority DESC, landed_at DESC, source_file DESC, line_no DESC) = 1
),
matrix_rows AS (
    SELECT source_file, sheet, row_no, any_value(range_start) AS range_start,
           any_value(range_end) AS range_end, any_value(landed_at) AS landed_at, any_value(cells) AS cells
    FROM workbook_rows
    WHERE report = 'traffic_events' AND row_no >= 4
    GROUP BY source_file, sheet, row_no
),
matrix AS (
    SELECT source_file, row_no, landed_at, cells, range_start,
           unnest(range(0, greatest(datediff('day', range_start, range_end) + 1, 0))) AS k
    FROM matrix_rows
),
matrix_days AS (
    SELECT source_file, row_no, landed_at, cells, (range_start + k::INTEGER) AS day, cells[5 + k] AS raw_count
    FROM matrix
),
speed_traffic AS (
    SELECT 'speed' AS feed, 1 AS priority, source_file, landed_at,
           regexp_replace(cells[1], '^\s+|\s+$', '', 'g') AS location_code, day AS date, TRY_CAST(trunc(TRY_CAST(regexp_replace(raw_count, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS count, row_no AS line_no
    FROM matrix_days
    WHERE TRY_CAST(trunc(TRY_CAST(regexp_replace(raw_count, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) IS NOT NULL
),
signal_lines AS (
    SELECT source_file, line_no, any_value(cam_type) AS cam_type, any_value(report_date) AS report_date,
           any_value(landed_at) AS landed_at, any_value(location_code) AS location_code,
           any_value(ddate) AS ddate, any_value(veh_pass) AS veh_pass
    FROM signal_traffic_lines
    GROUP BY source_file, line_no
),
signal_traffic AS (
    SELECT 'signal' AS feed, 2 AS priority, source_file, landed_at,
           regexp_replace(location_code, '^\s+|\s+$', '', 'g') AS location_code, coalesce(try_strptime(ddate, '%b %d, %Y'), try_strptime(ddate, '%m/%d/%Y'))::DATE AS date, TRY_CAST(trunc(TRY_CAST(regexp_replace(veh_pass, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS count, line_no
    FROM signal_lines
    WHERE coalesce(try_strptime(ddate, '%b %d, %Y'), try_strptime(ddate, '%m/%d/%Y'))::DATE IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(regexp_replace(veh_pass, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) IS NOT NULL
),
traffic_ranked AS (
    SELECT * FROM speed_traffic UNION ALL SELECT * FROM signal_traffic
),
traffic AS (
    SELECT location_code, date, count
    FROM traffic_ranked
    WHERE location_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_code, date
                               ORDER BY priority DESC, landed_at DESC, source_file DESC, line_no DESC) = 1
),
t AS (SELECT location_code, min(date) AS t_first, max(date) AS t_last FROM traffic GROUP BY location_code),
v AS (SELECT location_code, min(date) AS v_first, max(date) AS v_last FROM violations GROUP BY location_code)
SELECT coalesce(t.location_code, v.location_code) AS location_code,
       CASE WHEN t.t_first IS NOT NULL THEN t.t_first ELSE v.v_first END AS first_day,
       CASE WHEN t.t_first IS NOT NULL THEN t.t_last ELSE v.v_last END AS last_day
FROM t FULL OUTER JOIN v ON t.location_code = v.location_code
