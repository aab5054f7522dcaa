-- Home ownership rate per year and county.
WITH c AS (SELECT * FROM report_cells WHERE regexp_matches(file, '^\d+年住宅狀況\.xls$')),
reg AS (SELECT file, sheet_idx, col, value AS region FROM c WHERE row = 1 AND col > 0),
ind AS (SELECT file, sheet_idx, row, CASE WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '自有住宅率' THEN 'home_ownership_rate' END AS name FROM c WHERE row >= 2 AND col = 0),
val AS (SELECT c.file, c.sheet_idx, c.col, ind.name, c.value AS v FROM c JOIN ind USING (file, sheet_idx, row)
        WHERE c.row >= 2 AND c.col > 0 AND ind.name IS NOT NULL),
known AS (SELECT DISTINCT countyname FROM postal_code),
t AS (SELECT reg.file, reg.col, translate(regexp_replace(region, '[\s\x{3000}]', '', 'g'), '台', '臺') AS a, name, v FROM reg LEFT JOIN val USING (file, sheet_idx, col))
SELECT CAST(regexp_extract(file, '^(\d+)', 1) AS INTEGER) AS year, CASE WHEN a LIKE '%縣' AND a NOT IN (SELECT countyname FROM known)
                 AND (left(a, length(a) - 1) || '市') IN (SELECT countyname FROM known)
            THEN left(a, length(a) - 1) || '市' ELSE a END AS county,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'home_ownership_rate')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'home_ownership_rate')), ',', '') AS DOUBLE) END AS home_ownership_rate
FROM t GROUP BY file, col, a
