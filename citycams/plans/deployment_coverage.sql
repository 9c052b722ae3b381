-- Overlapping or touching deployments per location merged into periods.
WITH deployment_tables AS (
    SELECT page_id, regexp_extract_all(
               regexp_extract(html, '(?is)<table[^>]*class="detail"[^>]*border="1"[^>]*>(.*?)</table>', 1),
               '(?is)<tr[^>]*>(.*?)</tr>', 1) AS trs
    FROM portal_pages WHERE kind = 'deployments'
),
deployment_cells AS (
    SELECT page_id, (i - 1)::INTEGER AS row_pos,
           list_transform(regexp_extract_all(trs[i], '(?is)<td[^>]*>(.*?)</td>', 1),
                          lambda td: regexp_replace(regexp_replace(td, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g')) AS c
    FROM (SELECT page_id, trs, unnest(generate_series(1, len(trs))) AS i FROM deployment_tables)
),
deployments AS (
    SELECT page_id, row_pos, c[1] AS id,
           try_strptime(c[2], '%m/%d/%Y %I:%M:%S %p') AS start_time,
           try_strptime(c[3], '%m/%d/%Y %I:%M:%S %p') AS end_time,
           c[4] AS location, c[5] AS officer, c[6] AS equip_type, c[7] AS issued, c[8] AS rejected
    FROM deployment_cells
    WHERE len(c) = 8 AND c[2] <> '' AND c[3] <> ''
),
d AS (
    SELECT * FROM deployments WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time
),
marked AS (
    SELECT *, CASE WHEN max(end_time) OVER w_prev IS NULL OR start_time > max(end_time) OVER w_prev THEN 1 ELSE 0 END AS new_period
    FROM d
    WINDOW w_prev AS (PARTITION BY location ORDER BY start_time, end_time, page_id, row_pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
numbered AS (
    SELECT *, sum(new_period) OVER (PARTITION BY location ORDER BY start_time, end_time, page_id, row_pos
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
    FROM marked
)
SELECT location, min(start_time) AS period_start, max(end_time) AS period_end, count(*) AS deployments
FROM numbered GROUP BY location, period
