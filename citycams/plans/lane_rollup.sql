-- Lane rows summed per report file, day and location code as written; the
-- description is the first non-null one by line number.
WITH scan AS (
WITH lines AS (
    SELECT source_file, line_no, any_value(report_date) AS report_date, any_value(line) AS line
    FROM lane_lines
    WHERE line_no >= 3
    GROUP BY source_file, line_no
),
split AS (
    SELECT source_file, line_no, report_date, string_split(replace(line, ',', ''), chr(9)) AS f
    FROM lines
)
SELECT source_file, line_no, report_date,
       nullif(f[1], '') AS location_code,
       nullif(f[2], '') AS location_description,
       TRY_CAST(nullif(f[3], '') AS INTEGER) AS lane,
       TRY_CAST(nullif(f[4], '') AS BIGINT) AS vehicle_count,
       TRY_CAST(nullif(f[5], '') AS BIGINT) AS event_count,
       TRY_CAST(nullif(f[6], '') AS BIGINT) AS total_rejects,
       TRY_CAST(nullif(f[7], '') AS BIGINT) AS non_events,
       TRY_CAST(nullif(f[8], '') AS BIGINT) AS controllable,
       TRY_CAST(nullif(f[9], '') AS BIGINT) AS uncontrollable,
       TRY_CAST(nullif(f[10], '') AS BIGINT) AS pd_non_events,
       TRY_CAST(nullif(f[11], '') AS BIGINT) AS pd_controllable,
       TRY_CAST(nullif(f[12], '') AS BIGINT) AS pd_uncontrollable,
       TRY_CAST(nullif(f[13], '') AS BIGINT) AS events_still_in_wf,
       TRY_CAST(nullif(f[14], '') AS BIGINT) AS total_docs_issued,
       TRY_CAST(nullif(f[15], '') AS BIGINT) AS citations_issued,
       TRY_CAST(nullif(f[16], '') AS BIGINT) AS nov_issued,
       TRY_CAST(nullif(f[17], '') AS BIGINT) AS warning_issued,
       try_strptime(nullif(f[18], ''), '%m/%d/%Y %I:%M:%S %p') AS last_violation_date
FROM split
WHERE len(f) >= 18

)
SELECT source_file, report_date AS date, location_code,
       arg_min(location_description, line_no) FILTER (WHERE location_description IS NOT NULL) AS location_description,
       coalesce(sum(vehicle_count), 0)::BIGINT AS vehicle_count,
       coalesce(sum(event_count), 0)::BIGINT AS event_count,
       coalesce(sum(total_rejects), 0)::BIGINT AS total_rejects,
       coalesce(sum(non_events), 0)::BIGINT AS non_events,
       coalesce(sum(controllable), 0)::BIGINT AS controllable,
       coalesce(sum(uncontrollable), 0)::BIGINT AS uncontrollable,
       coalesce(sum(pd_non_events), 0)::BIGINT AS pd_non_events,
       coalesce(sum(pd_controllable), 0)::BIGINT AS pd_controllable,
       coalesce(sum(pd_uncontrollable), 0)::BIGINT AS pd_uncontrollable,
       coalesce(sum(events_still_in_wf), 0)::BIGINT AS events_still_in_wf,
       coalesce(sum(total_docs_issued), 0)::BIGINT AS total_docs_issued,
       coalesce(sum(citations_issued), 0)::BIGINT AS citations_issued,
       coalesce(sum(nov_issued), 0)::BIGINT AS nov_issued,
       coalesce(sum(warning_issued), 0)::BIGINT AS warning_issued
FROM scan
WHERE location_code IS NOT NULL
GROUP BY source_file, report_date, location_code
