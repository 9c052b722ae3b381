-- Over-height cameras offered by the location selector pages.
WITH blocks AS (
    SELECT page_id, regexp_extract_all(regexp_extract(html, '(?is)<select[^>]*id="ComboBox0"[^>]*>(.*?)</select>', 1),
                                       '(?is)<option[^>]*>(.*?)</option>', 1) AS opts
    FROM portal_pages WHERE kind = 'site_list'
),
options AS (
    SELECT page_id, opts[i] AS text, i AS pos
    FROM (SELECT page_id, opts, unnest(generate_series(1, len(opts))) AS i FROM blocks)
)
SELECT page_id, CASE WHEN position(' - ' IN text) > 0 THEN substr(text, 1, position(' - ' IN text) - 1) ELSE text END AS code, arg_min(CASE WHEN position(' - ' IN text) > 0 THEN substr(text, position(' - ' IN text) + 3) END, pos) AS description
FROM options WHERE text <> 'All Locations'
GROUP BY 1, 2
