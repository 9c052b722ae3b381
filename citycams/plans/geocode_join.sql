-- Coordinates per camera address from the geocoder's first answer above score 80.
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
)
SELECT address, query, lat, long FROM geo
