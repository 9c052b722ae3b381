-- Fact rows whose non-null location or category has no dimension row.
WITH site_paras AS (
    SELECT page_id, fetched_at, html,
           replace(replace(replace(replace(replace(regexp_replace(regexp_extract(html, '(?is)<p[^>]*>([^<]*Effective Date[^<]*)</p>', 1), '(?i)&nbsp;|\xA0', ' ', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS para
    FROM portal_pages WHERE kind = 'site'
),
site_matched AS (
    SELECT *, regexp_matches(para, 'Site Code: ?([0-9]*) {2,}(.*?) {2,}Jurisdiction: ?(\S?) {2,}Date Created: ?(.*?) {2,}Created By: ?(.*?) {2,}Effective Date: ?(.*?) {2,}Speed Limit: ?([0-9]*) {2,}Status: ?(\w*)') AND NOT contains(html, 'No location exists with the selected ID!') AS matched
    FROM site_paras
),
site_pages AS (
    SELECT page_id, fetched_at,
           CASE WHEN matched THEN nullif(regexp_extract(para, 'Site Code: ?([0-9]*) {2,}(.*?) {2,}Jurisdiction: ?(\S?) {2,}Date Created: ?(.*?) {2,}Created By: ?(.*?) {2,}Effective Date: ?(.*?) {2,}Speed Limit: ?([0-9]*) {2,}Status: ?(\w*)', 1), '') END AS site_code,
           CASE WHEN matched THEN nullif(regexp_extract(para, 'Site Code: ?([0-9]*) {2,}(.*?) {2,}Jurisdiction: ?(\S?) {2,}Date Created: ?(.*?) {2,}Created By: ?(.*?) {2,}Effective Date: ?(.*?) {2,}Speed Limit: ?([0-9]*) {2,}Status: ?(\w*)', 2), '') END AS location,
           CASE WHEN matched THEN nullif(regexp_extract(para, 'Site Code: ?([0-9]*) {2,}(.*?) {2,}Jurisdiction: ?(\S?) {2,}Date Created: ?(.*?) {2,}Created By: ?(.*?) {2,}Effective Date: ?(.*?) {2,}Speed Limit: ?([0-9]*) {2,}Status: ?(\w*)', 3), '') END AS jurisdiction,
           CASE WHEN matched THEN nullif(regexp_extract(para, 'Site Code: ?([0-9]*) {2,}(.*?) {2,}Jurisdiction: ?(\S?) {2,}Date Created: ?(.*?) {2,}Created By: ?(.*?) {2,}Effective Date: ?(.*?) {2,}Speed Limit: ?([0-9]*) {2,}Status: ?(\w*)', 4), '') END AS date_created,
           CASE WHEN matched THEN nullif(regexp_extract(para, 'Site Code: ?([0-9]*) {2,}(.*?) {2,}Jurisdiction: ?(\S?) {2,}Date Created: ?(.*?) {2,}Created By: ?(.*?) {2,}Effective Date: ?(.*?) {2,}Speed Limit: ?([0-9]*) {2,}Status: ?(\w*)', 5), '') END AS created_by,
           CASE WHEN matched THEN nullif(regexp_extract(para, 'Site Code: ?([0-9]*) {2,}(.*?) {2,}Jurisdiction: ?(\S?) {2,}Date Created: ?(.*?) {2,}Created By: ?(.*?) {2,}Effective Date: ?(.*?) {2,}Speed Limit: ?([0-9]*) {2,}Status: ?(\w*)', 6), '') END AS effective_date,
           CASE WHEN matched THEN nullif(regexp_extract(para, 'Site Code: ?([0-9]*) {2,}(.*?) {2,}Jurisdiction: ?(\S?) {2,}Date Created: ?(.*?) {2,}Created By: ?(.*?) {2,}Effective Date: ?(.*?) {2,}Speed Limit: ?([0-9]*) {2,}Status: ?(\w*)', 7), '') END AS speed_limit,
           CASE WHEN matched THEN nullif(regexp_extract(para, 'Site Code: ?([0-9]*) {2,}(.*?) {2,}Jurisdiction: ?(\S?) {2,}Date Created: ?(.*?) {2,}Created By: ?(.*?) {2,}Effective Date: ?(.*?) {2,}Speed Limit: ?([0-9]*) {2,}Status: ?(\w*)', 8), '') END AS status,
           CASE WHEN matched THEN CASE WHEN contains(html, 'CityRL') THEN 'RL'
                                       WHEN contains(html, 'CityOH') THEN 'OH' END END AS cam_type
    FROM site_matched
),
defs AS (
    SELECT def_id, report_name, fetched_at,
           json_transform(body, '{"Message": "VARCHAR", "Definition": {"ReportName": "VARCHAR"}, "Parameters": [{"ParmTitle": "VARCHAR", "ParmDataType": "VARCHAR", "ParmValue": "VARCHAR", "ParmList": [{"Value": "VARCHAR", "Description": "VARCHAR"}]}]}') AS doc
    FROM report_definitions
),
valid_defs AS (
    SELECT * FROM defs
    WHERE NOT contains(coalesce(doc.Message, ''), 'No HTTP resource was found that matches the request URI')
      AND NOT contains(coalesce(doc.Message, ''), 'An error has occurred')
),
latest_def AS (
    SELECT * FROM valid_defs WHERE report_name = 'LOCATION PERFORMANCE DETAIL'
    ORDER BY fetched_at DESC, def_id DESC LIMIT 1
),
params AS (
    SELECT def_id, doc.Parameters[i] AS p, i - 1 AS parm_pos
    FROM (SELECT def_id, doc, unnest(generate_series(1, len(doc.Parameters))) AS i FROM latest_def)
),
entries AS (
    SELECT def_id, parm_pos, p.ParmTitle AS title, p.ParmList[j].Value AS value,
           p.ParmList[j].Description AS description, j - 1 AS entry_pos
    FROM (SELECT def_id, parm_pos, p, unnest(generate_series(1, len(p.ParmList))) AS j FROM params)
),
speed_entries AS (
    SELECT CASE WHEN position(' - ' IN description) > 0 THEN substr(description, 1, position(' - ' IN description) - 1) ELSE description END AS location_code, nullif(CASE WHEN position(' - ' IN description) > 0 THEN substr(description, position(' - ' IN description) + 3) END, '') AS location,
           parm_pos, entry_pos
    FROM entries WHERE title = 'Violation Locations'
),
speed_list AS (
    SELECT location_code, arg_min(location, (parm_pos, entry_pos)) AS location
    FROM speed_entries WHERE location_code IS NOT NULL AND location_code <> ''
    GROUP BY location_code
),
addresses AS (
    SELECT DISTINCT address FROM (
        SELECT location AS address FROM site_pages UNION ALL SELECT location FROM speed_list
    ) WHERE address IS NOT NULL
),
best AS (
    SELECT query, arg_min(score, (rank, -score, x, y)) AS score, arg_min(x, (rank, -score, x, y)) AS x,
           arg_min(y, (rank, -score, x, y)) AS y
    FROM geocode_results GROUP BY query
),
geo AS (
    SELECT a.address, a.query, CASE WHEN b.score > 80 THEN b.y END AS lat, CASE WHEN b.score > 80 THEN b.x END AS long
    FROM (SELECT address, regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(upper(address), ' BLK ', ' '), ' BLOCK ', ' '), 'JONES FALLS', 'I-83'), 'JONES FALLS EXPWY', 'I-83'), 'JONES FALLS EXPRESSWAY', 'I-83'), 'BLKLOCH', 'LOCH'), ' HW', ' HWY'), ' SB', ''), ' NB', ''), ' WB', ''), ' EB', ''), '^([0-9]*) N\.? ', '\1 NORTH '), '^([0-9]*) S\.? ', '\1 SOUTH '), '^([0-9]*) E\.? ', '\1 EAST '), '^([0-9]*) W\.? ', '\1 WEST ') || ', Harbor City, MD' AS query FROM addresses) a
    LEFT JOIN best b USING (query)
),
lane AS (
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
t_span AS (SELECT location_code, min(date) AS t_first, max(date) AS t_last FROM traffic GROUP BY location_code),
v_span AS (SELECT location_code, min(date) AS v_first, max(date) AS v_last FROM violations GROUP BY location_code),
spans AS (
    SELECT coalesce(t.location_code, v.location_code) AS location_code,
           CASE WHEN t.t_first IS NOT NULL THEN t.t_first ELSE v.v_first END AS first_day,
           CASE WHEN t.t_first IS NOT NULL THEN t.t_last ELSE v.v_last END AS last_day
    FROM t_span t FULL OUTER JOIN v_span v ON t.location_code = v.location_code
),
latest_site AS (
    SELECT * FROM site_pages WHERE site_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_code ORDER BY fetched_at DESC, page_id DESC) = 1
),
signal_rows AS (
    SELECT s.site_code AS location_code, s.location AS locationdescription,
           TRY_CAST(g.lat AS DECIMAL(6,4)) AS lat, TRY_CAST(g.long AS DECIMAL(6,4)) AS long, s.cam_type,
           coalesce(try_strptime(s.effective_date, '%b %d, %Y')::DATE, sp.first_day) AS effective_date,
           sp.last_day AS last_record,
           datediff('day', coalesce(try_strptime(s.effective_date, '%b %d, %Y')::DATE, sp.first_day), sp.last_day)::INTEGER AS days_active,
           coalesce(TRY_CAST(s.speed_limit AS INTEGER), 0) AS speed_limit,
           s.status = 'Active' AS status
    FROM latest_site s LEFT JOIN spans sp ON sp.location_code = s.site_code
    LEFT JOIN geo g ON g.address = s.location
),
speed_rows AS (
    SELECT c.location_code, c.location AS locationdescription,
           TRY_CAST(g.lat AS DECIMAL(6,4)) AS lat, TRY_CAST(g.long AS DECIMAL(6,4)) AS long, 'SC' AS cam_type,
           sp.first_day AS effective_date, sp.last_day AS last_record,
           datediff('day', sp.first_day, sp.last_day)::INTEGER AS days_active,
           NULL::INTEGER AS speed_limit, NULL::BOOLEAN AS status
    FROM speed_list c LEFT JOIN geo g ON g.address = c.location
    LEFT JOIN spans sp ON sp.location_code = c.location_code
    WHERE NOT (c.location IS NOT NULL AND c.location <> ''
               AND (coalesce(g.lat, 0) = 0 OR coalesce(g.long, 0) = 0))
),
conformed AS (
    SELECT source_file, line_no, landed_at,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(location_code, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT)::VARCHAR AS location_code,
           TRY_CAST(CASE WHEN regexp_matches(deployment_number, '^\s*[+-]?[0-9]+\s*$') THEN deployment_number END AS INTEGER) AS deployment_no,
           try_strptime(vio_date, '%m/%d/%Y %I:%M:%S %p') AS violation_date,
           TRY_CAST(amber_time AS DECIMAL(5,3)) AS amber_time,
           amber_reject_code,
           TRY_CAST(CASE WHEN regexp_matches(event_number, '^\s*[+-]?[0-9]+\s*$') THEN event_number END AS BIGINT) AS event_number
    FROM amber_lines
),
amber AS (
    SELECT event_number, location_code, deployment_no, violation_date, amber_time, amber_reject_code
    FROM conformed
    WHERE event_number IS NOT NULL AND deployment_no IS NOT NULL
      AND violation_date IS NOT NULL AND amber_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_number
                               ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
),
dimcodes AS (SELECT location_code FROM signal_rows UNION SELECT location_code FROM speed_rows),
fails AS (
    SELECT 'violations' AS fact_table, 'location_code' AS key_column, location_code AS key_value FROM violations
    WHERE location_code IS NOT NULL AND location_code NOT IN (SELECT location_code FROM dimcodes WHERE location_code IS NOT NULL)
    UNION ALL
    SELECT 'violations', 'violation_cat', violation_cat::VARCHAR FROM violations
    WHERE violation_cat IS NOT NULL AND violation_cat NOT IN (0, 1, 2, 3, 4, 5)
    UNION ALL
    SELECT 'traffic_counts', 'location_code', location_code FROM traffic
    WHERE location_code IS NOT NULL AND location_code NOT IN (SELECT location_code FROM dimcodes WHERE location_code IS NOT NULL)
    UNION ALL
    SELECT 'amber_time_rejects', 'location_code', location_code FROM amber
    WHERE location_code IS NOT NULL AND location_code NOT IN (SELECT location_code FROM dimcodes WHERE location_code IS NOT NULL)
)
SELECT fact_table, key_column, key_value, count(*) AS rows FROM fails GROUP BY ALL
