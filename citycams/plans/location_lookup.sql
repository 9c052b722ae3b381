-- Address of every pick-list id and of the id INVALID.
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
firsts AS (
    SELECT value AS location_id, arg_min(description, (parm_pos, entry_pos)) AS description
    FROM entries GROUP BY value
),
ids AS (
    SELECT location_id FROM firsts WHERE location_id IS NOT NULL UNION SELECT 'INVALID'
)
SELECT ids.location_id, CASE WHEN position(' - ' IN f.description) > 0 THEN substr(f.description, position(' - ' IN f.description) + 3) END AS address
FROM ids LEFT JOIN firsts f USING (location_id)
