-- Parameters of every valid report definition.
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
p AS (
    SELECT def_id, doc, unnest(generate_series(1, len(doc.Parameters))) AS i
    FROM valid_defs WHERE doc.Parameters IS NOT NULL
)
SELECT def_id, (i - 1)::INTEGER AS parm_pos, doc.Definition.ReportName AS report_name,
       doc.Parameters[i].ParmTitle AS parm_title, doc.Parameters[i].ParmDataType AS parm_data_type,
       doc.Parameters[i].ParmValue AS parm_value, coalesce(len(doc.Parameters[i].ParmList), 0)::INTEGER AS list_size
FROM p
