-- Age-specific fertility rates per year (100 on) and county with mean ages at birth and first birth.
WITH f AS (SELECT * FROM report_cells WHERE file = 'fertility_rates.xlsx'),
cty AS (SELECT (col - 1) // 7 AS block, translate(regexp_replace(value, '[\s\x{3000}]', '', 'g'), '台', '臺') AS county
        FROM f WHERE sheet_idx = 0 AND row = 1 AND col >= 1),
ages AS (SELECT col, 'age' || replace(regexp_extract(regexp_replace(value, '[\s\x{3000}]', '', 'g'), '^(\d+-\d+)歲$', 1), '-', '_') || '_childbearing' AS name
         FROM f WHERE sheet_idx = 0 AND row = 2 AND col >= 1),
yrs AS (SELECT row, TRY_CAST(regexp_extract(regexp_replace(value, '[\s\x{3000}]', '', 'g'), '^(\d+)', 1) AS INTEGER) AS year
        FROM f WHERE sheet_idx = 0 AND row > 2 AND col = 0),
vals AS (SELECT row, col, (col - 1) // 7 AS block, CASE WHEN trim(value) = '-' THEN NULL ELSE TRY_CAST(replace(trim(value), ',', '') AS DOUBLE) END AS x FROM f WHERE sheet_idx = 0 AND row > 2 AND col >= 1),
r AS (SELECT y.year, c.county, max(CASE WHEN name = 'age15_19_childbearing' THEN x END) AS age15_19_childbearing, max(CASE WHEN name = 'age20_24_childbearing' THEN x END) AS age20_24_childbearing, max(CASE WHEN name = 'age25_29_childbearing' THEN x END) AS age25_29_childbearing, max(CASE WHEN name = 'age30_34_childbearing' THEN x END) AS age30_34_childbearing, max(CASE WHEN name = 'age35_39_childbearing' THEN x END) AS age35_39_childbearing, max(CASE WHEN name = 'age40_44_childbearing' THEN x END) AS age40_44_childbearing, max(CASE WHEN name = 'age45_49_childbearing' THEN x END) AS age45_49_childbearing
      FROM vals v JOIN yrs y USING (row) JOIN cty c USING (block) LEFT JOIN ages a USING (col)
      GROUP BY y.year, c.county),
kept AS (SELECT * FROM r WHERE year >= 100 AND NOT (age15_19_childbearing IS NULL AND age20_24_childbearing IS NULL AND age25_29_childbearing IS NULL AND age30_34_childbearing IS NULL AND age35_39_childbearing IS NULL AND age40_44_childbearing IS NULL AND age45_49_childbearing IS NULL)),
mean AS (SELECT s.sheet_idx, h.year, translate(regexp_replace(k.value, '[\s\x{3000}]', '', 'g'), '台', '臺') AS county, max(CASE WHEN trim(s.value) = '-' THEN NULL ELSE TRY_CAST(replace(trim(s.value), ',', '') AS DOUBLE) END) AS x
         FROM f s
         JOIN (SELECT sheet_idx, col, TRY_CAST(regexp_extract(regexp_replace(value, '[\s\x{3000}]', '', 'g'), '^(\d+)', 1) AS INTEGER) AS year
               FROM f WHERE sheet_idx IN (1, 2) AND row = 1 AND col >= 1) h USING (sheet_idx, col)
         JOIN (SELECT sheet_idx, row, value FROM f WHERE sheet_idx IN (1, 2) AND row > 1 AND col = 0) k USING (sheet_idx, row)
         WHERE s.sheet_idx IN (1, 2) AND s.row > 1 AND s.col >= 1
         GROUP BY ALL)
SELECT kept.year, kept.county, coalesce(age15_19_childbearing, 0) AS age15_19_childbearing, coalesce(age20_24_childbearing, 0) AS age20_24_childbearing, coalesce(age25_29_childbearing, 0) AS age25_29_childbearing, coalesce(age30_34_childbearing, 0) AS age30_34_childbearing, coalesce(age35_39_childbearing, 0) AS age35_39_childbearing, coalesce(age40_44_childbearing, 0) AS age40_44_childbearing, coalesce(age45_49_childbearing, 0) AS age45_49_childbearing,
       m1.x AS mean_age_childbearing, m2.x AS mean_age_first_childbearing
FROM kept
LEFT JOIN mean m1 ON m1.sheet_idx = 1 AND m1.year = kept.year AND m1.county = kept.county
LEFT JOIN mean m2 ON m2.sheet_idx = 2 AND m2.year = kept.year AND m2.county = kept.county
