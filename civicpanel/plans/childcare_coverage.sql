-- Share of each county's children aged 0-2 in childcare, per year.
WITH care AS (
WITH c AS (SELECT * FROM report_cells WHERE regexp_matches(file, '^\d+托育統計\.xls$')),
lab AS (SELECT file, sheet_idx, row, value AS label FROM c
        WHERE col = 0 AND row >= 2 AND NOT starts_with(regexp_replace(value, '[\s\x{3000}]', '', 'g'), '資料來源') AND regexp_replace(value, '[\s\x{3000}]', '', 'g') <> '總計'),
hdr AS (SELECT file, sheet_idx, col, CASE WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '托育人數' THEN 'total' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '托嬰中心數' THEN 'totla_childcare_center' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '私立托嬰中心數' THEN 'private_childcare_center' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '公設民營托嬰中心數' THEN 'public_to_private_childcare_center' END AS name FROM c WHERE row = 1 AND col > 0),
val AS (SELECT c.file, c.sheet_idx, c.row, hdr.name, c.value AS v FROM c JOIN hdr USING (file, sheet_idx, col)
        WHERE c.row >= 2 AND hdr.name IS NOT NULL),
known AS (SELECT DISTINCT countyname FROM postal_code),
t AS (SELECT lab.file, lab.row, translate(regexp_replace(label, '[\s\x{3000}]', '', 'g'), '台', '臺') AS a, name, v FROM lab LEFT JOIN val USING (file, sheet_idx, row))
SELECT CAST(regexp_extract(file, '^(\d+)', 1) AS INTEGER) AS year, CASE WHEN a LIKE '%縣' AND a NOT IN (SELECT countyname FROM known)
                 AND (left(a, length(a) - 1) || '市') IN (SELECT countyname FROM known)
            THEN left(a, length(a) - 1) || '市' ELSE a END AS city,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'total')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'total')), ',', '') AS BIGINT) END AS total,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'totla_childcare_center')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'totla_childcare_center')), ',', '') AS BIGINT) END AS totla_childcare_center,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'private_childcare_center')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'private_childcare_center')), ',', '') AS BIGINT) END AS private_childcare_center,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'public_to_private_childcare_center')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'public_to_private_childcare_center')), ',', '') AS BIGINT) END AS public_to_private_childcare_center
FROM t GROUP BY file, row, a
),
d AS (SELECT DISTINCT * FROM demographic),
kids AS (SELECT CAST(regexp_extract(info_time, '^(\d+)', 1) AS INTEGER) AS year, county,
                sum(column108 + column109 + column110) AS age_0_2_population
         FROM d GROUP BY ALL)
SELECT c.year - 1911 AS year, c.city AS county, c.total AS total_babies, k.age_0_2_population,
       round(c.total / nullif(k.age_0_2_population, 0), 4) AS child_care_cover_ratio
FROM care c LEFT JOIN kids k ON k.year = c.year - 1911 AND k.county = c.city
