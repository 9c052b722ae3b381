-- Speed camera code and address from the latest valid location pick list.
WITH defs AS (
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
)
SELECT * FROM speed_list
