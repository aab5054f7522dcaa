-- Fourteen household budget indicators per year and county.
WITH c AS (SELECT * FROM report_cells WHERE regexp_matches(file, '^\d+年家庭收支調查\.xls$')),
reg AS (SELECT file, sheet_idx, col, value AS region FROM c WHERE row = 1 AND col > 0),
ind AS (SELECT file, sheet_idx, row, CASE WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '戶數' THEN 'households' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '樣本數' THEN 'numbers_of_samples' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '平均每戶人數' THEN 'persons_per_household' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '平均每戶成年人數' THEN 'adults_per_household' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '平均每戶就業人數' THEN 'persons_employed_per_household' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '平均每戶所得收入者人數' THEN 'income_recipients_per_household' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '所得總額' THEN 'total_receipts' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '非消費支出' THEN 'nonconsumption_expenditures' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '可支配所得平均數' THEN 'disposable_income_mean' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '可支配所得中位數' THEN 'disposable_income_median' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '消費支出' THEN 'consumption_expenditures' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '儲蓄' THEN 'saving' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '經常性收入' THEN 'current_receipts' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '可支配所得標準差' THEN 'disposable_income_sd' END AS name FROM c WHERE row >= 2 AND col = 0),
val AS (SELECT c.file, c.sheet_idx, c.col, ind.name, c.value AS v FROM c JOIN ind USING (file, sheet_idx, row)
        WHERE c.row >= 2 AND c.col > 0 AND ind.name IS NOT NULL),
known AS (SELECT DISTINCT countyname FROM postal_code),
t AS (SELECT reg.file, reg.col, translate(regexp_replace(region, '[\s\x{3000}]', '', 'g'), '台', '臺') AS a, name, v FROM reg LEFT JOIN val USING (file, sheet_idx, col))
SELECT CAST(regexp_extract(file, '^(\d+)', 1) AS INTEGER) AS year, CASE WHEN a LIKE '%縣' AND a NOT IN (SELECT countyname FROM known)
                 AND (left(a, length(a) - 1) || '市') IN (SELECT countyname FROM known)
            THEN left(a, length(a) - 1) || '市' ELSE a END AS county,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'households')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'households')), ',', '') AS BIGINT) END AS households,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'numbers_of_samples')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'numbers_of_samples')), ',', '') AS BIGINT) END AS numbers_of_samples,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'persons_per_household')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'persons_per_household')), ',', '') AS DOUBLE) END AS persons_per_household,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'adults_per_household')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'adults_per_household')), ',', '') AS DOUBLE) END AS adults_per_household,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'persons_employed_per_household')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'persons_employed_per_household')), ',', '') AS DOUBLE) END AS persons_employed_per_household,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'income_recipients_per_household')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'income_recipients_per_household')), ',', '') AS DOUBLE) END AS income_recipients_per_household,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'total_receipts')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'total_receipts')), ',', '') AS DOUBLE) END AS total_receipts,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'nonconsumption_expenditures')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'nonconsumption_expenditures')), ',', '') AS DOUBLE) END AS nonconsumption_expenditures,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'disposable_income_mean')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'disposable_income_mean')), ',', '') AS DOUBLE) END AS disposable_income_mean,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'disposable_income_median')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'disposable_income_median')), ',', '') AS DOUBLE) END AS disposable_income_median,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'consumption_expenditures')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'consumption_expenditures')), ',', '') AS DOUBLE) END AS consumption_expenditures,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'saving')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'saving')), ',', '') AS DOUBLE) END AS saving,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'current_receipts')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'current_receipts')), ',', '') AS DOUBLE) END AS current_receipts,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'disposable_income_sd')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'disposable_income_sd')), ',', '') AS DOUBLE) END AS disposable_income_sd
FROM t GROUP BY file, col, a
