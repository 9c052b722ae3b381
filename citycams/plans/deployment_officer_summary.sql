-- Deployments, hours, issued and rejected per officer and month.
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
)
SELECT officer, date_trunc('month', start_time)::DATE AS month, count(*) AS deployments,
       sum(date_diff('second', start_time, end_time))::DOUBLE / 3600.0::DOUBLE AS hours,
       sum(TRY_CAST(trunc(TRY_CAST(regexp_replace(issued, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT))::BIGINT AS issued, sum(TRY_CAST(trunc(TRY_CAST(regexp_replace(rejected, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT))::BIGINT AS rejected
FROM deployments GROUP BY ALL
