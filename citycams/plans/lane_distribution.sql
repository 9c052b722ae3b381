-- Vehicle share per lane for each speed camera, latest file per report day.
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
),
files AS (
    SELECT report_date, source_file, max(landed_at) AS landed_at FROM lane_lines GROUP BY ALL
),
latest AS (
    SELECT report_date, arg_max(source_file, (landed_at, source_file)) AS source_file FROM files GROUP BY report_date
),
per_lane AS (
    SELECT regexp_replace(s.location_code, '^\s+|\s+$', '', 'g') AS location_code, s.lane,
           coalesce(sum(s.vehicle_count), 0)::BIGINT AS vehicles
    FROM scan s JOIN latest l ON s.report_date = l.report_date AND s.source_file = l.source_file
    GROUP BY ALL
)
SELECT location_code, lane, vehicles,
       CASE WHEN sum(vehicles) OVER (PARTITION BY location_code) <> 0
            THEN vehicles / sum(vehicles) OVER (PARTITION BY location_code) END::DOUBLE AS share
FROM per_lane
