-- The location id of each client-summary label; the total line is 0.
SELECT source_file, line_no, locations,
       CASE WHEN locations = 'All Locations' THEN 0
            ELSE TRY_CAST(nullif(regexp_extract(locations, '^([0-9]+)', 1), '') AS BIGINT) END AS location_id
FROM client_summary_lines
