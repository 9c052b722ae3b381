-- Review-line locations split once at the first ' - '.
SELECT source_file, line_no, location,
       CASE WHEN position(' - ' IN location) > 0 THEN substr(location, 1, position(' - ' IN location) - 1) ELSE location END AS code,
       CASE WHEN position(' - ' IN location) > 0 THEN substr(location, position(' - ' IN location) + 3) END AS description
FROM review_lines
