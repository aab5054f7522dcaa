-- Rows and columns written to the two dashboard CSV files.
WITH town AS (
WITH d AS (SELECT DISTINCT * FROM demographic),
s AS (
  SELECT CAST(regexp_extract(info_time, '^(\d+)', 1) AS INTEGER) AS year, county_id, county,
         CASE WHEN length(town_id) = 7 THEN '0' || town_id ELSE town_id END AS town_id, town,
         sum(column2) AS population, sum(column52) AS births_nums, sum(column59) AS deaths_nums,
         sum(column66) AS immigration_nums, sum(column67) AS migration_nums,
         sum(column33) AS toddler_nums, sum(column34) AS worker_nums, sum(column35) AS elderly_nums,
         sum(column60) AS married_pairs,
         sum(column108 + column109 + column110) AS age_0_2_population,
         sum(column111 + column112 + column113 + column114) AS age_3_6_population
  FROM d GROUP BY ALL
)
SELECT s.*, p.zipcode
FROM s LEFT JOIN postal_code p ON p.countyname = s.county AND p.townname = s.town
WHERE s.year <= 108
ORDER BY p.zipcode NULLS LAST, s.year
),
county AS (
WITH town_mart AS (
WITH d AS (SELECT DISTINCT * FROM demographic),
s AS (
  SELECT CAST(regexp_extract(info_time, '^(\d+)', 1) AS INTEGER) AS year, county_id, county,
         CASE WHEN length(town_id) = 7 THEN '0' || town_id ELSE town_id END AS town_id, town,
         sum(column2) AS population, sum(column52) AS births_nums, sum(column59) AS deaths_nums,
         sum(column66) AS immigration_nums, sum(column67) AS migration_nums,
         sum(column33) AS toddler_nums, sum(column34) AS worker_nums, sum(column35) AS elderly_nums,
         sum(column60) AS married_pairs,
         sum(column108 + column109 + column110) AS age_0_2_population,
         sum(column111 + column112 + column113 + column114) AS age_3_6_population
  FROM d GROUP BY ALL
)
SELECT s.*, p.zipcode
FROM s LEFT JOIN postal_code p ON p.countyname = s.county AND p.townname = s.town
WHERE s.year <= 108
ORDER BY p.zipcode NULLS LAST, s.year
),
family_budget_ingest AS (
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
),
unemployment_ingest AS (
WITH c AS (SELECT * FROM report_cells WHERE regexp_matches(file, '^\d+年失業率\.xls$')),
lab AS (SELECT file, sheet_idx, row, value AS label FROM c
        WHERE col = 0 AND row >= 2 AND NOT starts_with(regexp_replace(value, '[\s\x{3000}]', '', 'g'), '資料來源')),
hdr AS (SELECT file, sheet_idx, col FROM c
        WHERE row = 1 AND col > 0 AND regexp_replace(value, '[\s\x{3000}]', '', 'g') = '失業率'),
val AS (SELECT c.file, c.sheet_idx, c.row, c.value FROM c JOIN hdr USING (file, sheet_idx, col) WHERE c.row >= 2),
known AS (SELECT DISTINCT countyname FROM postal_code),
t AS (SELECT CAST(regexp_extract(lab.file, '^(\d+)', 1) AS INTEGER) AS year,
             translate(regexp_replace(label, '[\s\x{3000}]', '', 'g'), '台', '臺') AS a, val.value AS v
      FROM lab LEFT JOIN val USING (file, sheet_idx, row))
SELECT year,
       CASE WHEN a LIKE '%縣' AND a NOT IN (SELECT countyname FROM known)
                 AND (left(a, length(a) - 1) || '市') IN (SELECT countyname FROM known)
            THEN left(a, length(a) - 1) || '市' ELSE a END AS area,
       CASE WHEN trim(v) = '-' THEN NULL ELSE TRY_CAST(replace(trim(v), ',', '') AS DOUBLE) END AS total
FROM t
),
house_burden_ingest AS (
WITH g AS (SELECT * FROM report_cells WHERE file IN ('房價所得比.csv', '貸款負擔率.csv')),
cities AS (SELECT file, col, translate(regexp_replace(value, '[\s\x{3000}]', '', 'g'), '台', '臺') AS city
           FROM g WHERE row = 0 AND col >= 1),
periods AS (SELECT file, row, regexp_replace(value, '[\s\x{3000}]', '', 'g') AS p FROM g WHERE row >= 1 AND col = 0),
v AS (SELECT g.file, TRY_CAST(regexp_extract(p, '^(\d+)Q([1-4])$', 1) AS INTEGER) AS year,
             TRY_CAST(regexp_extract(p, '^(\d+)Q([1-4])$', 2) AS INTEGER) AS season, city,
             TRY_CAST(replace(trim(g.value), ',', '') AS DOUBLE) AS x
      FROM g JOIN cities USING (file, col) JOIN periods USING (file, row)
      WHERE g.row >= 1 AND g.col >= 1 AND trim(g.value) <> '---'),
w AS (SELECT * FROM v WHERE x IS NOT NULL),
pos AS (SELECT file, year, season, dense_rank() OVER (PARTITION BY file ORDER BY year, season) AS k
        FROM (SELECT DISTINCT file, year, season FROM w)),
wk AS (SELECT w.*, pos.k FROM w JOIN pos USING (file, year, season)),
ch AS (SELECT a.file, a.year, a.season, a.city, a.x, round_even(a.x - b.x, 4) AS d
       FROM wk a LEFT JOIN wk b ON a.file = b.file AND a.city = b.city AND b.k = a.k - 4)
SELECT p.year, p.season, p.city, p.x AS pir, p.d AS year_change_pir, m.x AS mbr, m.d AS year_change_mbr
FROM ch p JOIN ch m ON p.year = m.year AND p.season = m.season AND p.city = m.city
WHERE p.file = '房價所得比.csv' AND m.file = '貸款負擔率.csv'
),
labor_force_ingest AS (
WITH valid AS (
  SELECT file FROM (
    SELECT r.file, count(DISTINCT r.row) FILTER (WHERE r.row >= 2 AND (n.note_row IS NULL OR r.row < n.note_row)) AS k
    FROM report_cells r LEFT JOIN (
      SELECT file, min(row) AS note_row FROM report_cells
      WHERE col = 0 AND row >= 2 AND starts_with(regexp_replace(value, '[\s\x{3000}]', '', 'g'), '資料來源') GROUP BY file) n USING (file)
    GROUP BY r.file) WHERE k = 23),
known AS (SELECT DISTINCT countyname FROM postal_code),
m_c AS (SELECT * FROM report_cells WHERE regexp_matches(file, '^\d+年勞動力參與率_婚姻\.xls$') AND file IN (SELECT file FROM valid)),
m_lab AS (SELECT file, sheet_idx, row, value AS label FROM m_c
        WHERE col = 0 AND row >= 2 AND NOT starts_with(regexp_replace(value, '[\s\x{3000}]', '', 'g'), '資料來源')),
m_hdr AS (SELECT file, sheet_idx, col, CASE WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '總計' THEN 'total' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '男' THEN 'male' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '女' THEN 'female' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '未婚總計' THEN 'never_married_total' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '未婚男' THEN 'never_married_male' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '未婚女' THEN 'never_married_female' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '有配偶總計' THEN 'married_total' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '有配偶男' THEN 'married_male' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '有配偶女' THEN 'married_female' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '離婚總計' THEN 'divorced_total' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '離婚男' THEN 'divorced_male' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '離婚女' THEN 'divorced_female' END AS name FROM m_c WHERE row = 1 AND col > 0),
m_val AS (SELECT c.file, c.sheet_idx, c.row, h.name, c.value AS v FROM m_c c JOIN m_hdr h USING (file, sheet_idx, col)
        WHERE c.row >= 2 AND h.name IS NOT NULL),
m_t AS (SELECT l.file, l.row, translate(regexp_replace(label, '[\s\x{3000}]', '', 'g'), '台', '臺') AS a, name, v FROM m_lab l LEFT JOIN m_val USING (file, sheet_idx, row)),
m_out AS (SELECT CAST(regexp_extract(file, '^(\d+)', 1) AS INTEGER) AS year, CASE WHEN a LIKE '%縣' AND a NOT IN (SELECT countyname FROM known)
                 AND (left(a, length(a) - 1) || '市') IN (SELECT countyname FROM known)
            THEN left(a, length(a) - 1) || '市' ELSE a END AS area,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'total')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'total')), ',', '') AS DOUBLE) END AS total,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'male')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'male')), ',', '') AS DOUBLE) END AS male,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'female')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'female')), ',', '') AS DOUBLE) END AS female,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'never_married_total')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'never_married_total')), ',', '') AS DOUBLE) END AS never_married_total,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'never_married_male')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'never_married_male')), ',', '') AS DOUBLE) END AS never_married_male,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'never_married_female')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'never_married_female')), ',', '') AS DOUBLE) END AS never_married_female,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'married_total')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'married_total')), ',', '') AS DOUBLE) END AS married_total,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'married_male')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'married_male')), ',', '') AS DOUBLE) END AS married_male,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'married_female')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'married_female')), ',', '') AS DOUBLE) END AS married_female,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'divorced_total')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'divorced_total')), ',', '') AS DOUBLE) END AS divorced_total,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'divorced_male')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'divorced_male')), ',', '') AS DOUBLE) END AS divorced_male,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'divorced_female')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'divorced_female')), ',', '') AS DOUBLE) END AS divorced_female
  FROM m_t GROUP BY file, row, a),
a_c AS (SELECT * FROM report_cells WHERE regexp_matches(file, '^\d+年勞動力參與率_年齡\.xls$') AND file IN (SELECT file FROM valid)),
a_lab AS (SELECT file, sheet_idx, row, value AS label FROM a_c
        WHERE col = 0 AND row >= 2 AND NOT starts_with(regexp_replace(value, '[\s\x{3000}]', '', 'g'), '資料來源')),
a_hdr AS (SELECT file, sheet_idx, col, CASE WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '15-19歲男' THEN 'age_15_19_male' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '15-19歲女' THEN 'age_15_19_female' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '20-24歲男' THEN 'age_20_24_male' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '20-24歲女' THEN 'age_20_24_female' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '25-29歲男' THEN 'age_25_29_male' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '25-29歲女' THEN 'age_25_29_female' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '30-34歲男' THEN 'age_30_34_male' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '30-34歲女' THEN 'age_30_34_female' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '35-39歲男' THEN 'age_35_39_male' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '35-39歲女' THEN 'age_35_39_female' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '40-44歲男' THEN 'age_40_44_male' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '40-44歲女' THEN 'age_40_44_female' END AS name FROM a_c WHERE row = 1 AND col > 0),
a_val AS (SELECT c.file, c.sheet_idx, c.row, h.name, c.value AS v FROM a_c c JOIN a_hdr h USING (file, sheet_idx, col)
        WHERE c.row >= 2 AND h.name IS NOT NULL),
a_t AS (SELECT l.file, l.row, translate(regexp_replace(label, '[\s\x{3000}]', '', 'g'), '台', '臺') AS a, name, v FROM a_lab l LEFT JOIN a_val USING (file, sheet_idx, row)),
a_out AS (SELECT CAST(regexp_extract(file, '^(\d+)', 1) AS INTEGER) AS year, CASE WHEN a LIKE '%縣' AND a NOT IN (SELECT countyname FROM known)
                 AND (left(a, length(a) - 1) || '市') IN (SELECT countyname FROM known)
            THEN left(a, length(a) - 1) || '市' ELSE a END AS area,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'age_15_19_male')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'age_15_19_male')), ',', '') AS DOUBLE) END AS age_15_19_male,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'age_15_19_female')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'age_15_19_female')), ',', '') AS DOUBLE) END AS age_15_19_female,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'age_20_24_male')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'age_20_24_male')), ',', '') AS DOUBLE) END AS age_20_24_male,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'age_20_24_female')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'age_20_24_female')), ',', '') AS DOUBLE) END AS age_20_24_female,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'age_25_29_male')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'age_25_29_male')), ',', '') AS DOUBLE) END AS age_25_29_male,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'age_25_29_female')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'age_25_29_female')), ',', '') AS DOUBLE) END AS age_25_29_female,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'age_30_34_male')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'age_30_34_male')), ',', '') AS DOUBLE) END AS age_30_34_male,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'age_30_34_female')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'age_30_34_female')), ',', '') AS DOUBLE) END AS age_30_34_female,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'age_35_39_male')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'age_35_39_male')), ',', '') AS DOUBLE) END AS age_35_39_male,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'age_35_39_female')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'age_35_39_female')), ',', '') AS DOUBLE) END AS age_35_39_female,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'age_40_44_male')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'age_40_44_male')), ',', '') AS DOUBLE) END AS age_40_44_male,
         CASE WHEN trim(max(v) FILTER (WHERE name = 'age_40_44_female')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'age_40_44_female')), ',', '') AS DOUBLE) END AS age_40_44_female
  FROM a_t GROUP BY file, row, a)
SELECT m.*, a.age_15_19_male, a.age_15_19_female, a.age_20_24_male, a.age_20_24_female, a.age_25_29_male, a.age_25_29_female, a.age_30_34_male, a.age_30_34_female, a.age_35_39_male, a.age_35_39_female, a.age_40_44_male, a.age_40_44_female
FROM m_out m LEFT JOIN a_out a USING (year, area)
),
fertility_ingest AS (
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
),
home_ownership_ingest AS (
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
),
kindergarten_counts_ingest AS (
WITH c AS (SELECT * FROM report_cells WHERE regexp_matches(file, '^\d+年幼兒園概況\.xls$')),
lab AS (SELECT file, sheet_idx, row, value AS label FROM c
        WHERE col = 0 AND row >= 2 AND NOT starts_with(regexp_replace(value, '[\s\x{3000}]', '', 'g'), '資料來源') AND regexp_replace(value, '[\s\x{3000}]', '', 'g') <> '總計'),
hdr AS (SELECT file, sheet_idx, col, CASE WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '總校數' THEN 'total_school_nums' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '公立校數' THEN 'public_school_nums' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '總幼生數' THEN 'total_children' WHEN regexp_replace(value, '[\s\x{3000}]', '', 'g') = '公立幼生數' THEN 'public_children' END AS name FROM c WHERE row = 1 AND col > 0),
val AS (SELECT c.file, c.sheet_idx, c.row, hdr.name, c.value AS v FROM c JOIN hdr USING (file, sheet_idx, col)
        WHERE c.row >= 2 AND hdr.name IS NOT NULL),
known AS (SELECT DISTINCT countyname FROM postal_code),
t AS (SELECT lab.file, lab.row, translate(regexp_replace(label, '[\s\x{3000}]', '', 'g'), '台', '臺') AS a, name, v FROM lab LEFT JOIN val USING (file, sheet_idx, row))
SELECT CAST(regexp_extract(file, '^(\d+)', 1) AS INTEGER) AS year, CASE WHEN a LIKE '%縣' AND a NOT IN (SELECT countyname FROM known)
                 AND (left(a, length(a) - 1) || '市') IN (SELECT countyname FROM known)
            THEN left(a, length(a) - 1) || '市' ELSE a END AS county,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'total_school_nums')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'total_school_nums')), ',', '') AS BIGINT) END AS total_school_nums,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'public_school_nums')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'public_school_nums')), ',', '') AS BIGINT) END AS public_school_nums,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'total_children')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'total_children')), ',', '') AS BIGINT) END AS total_children,
       CASE WHEN trim(max(v) FILTER (WHERE name = 'public_children')) = '-' THEN NULL ELSE TRY_CAST(replace(trim(max(v) FILTER (WHERE name = 'public_children')), ',', '') AS BIGINT) END AS public_children
FROM t GROUP BY file, row, a
),
childcare_ingest AS (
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
spine AS (SELECT DISTINCT year, county FROM town_mart)
SELECT s.year, s.county, b.disposable_income_median, u.total AS unemployment_rate,
       h.mbr AS mortgageBurdenRatio, h.pir AS priceIncomeRatio,
       l.age_15_19_female AS female_labor_ratio_15_19, l.age_20_24_female AS female_labor_ratio_20_24, l.age_25_29_female AS female_labor_ratio_25_29, l.age_30_34_female AS female_labor_ratio_30_34, l.age_35_39_female AS female_labor_ratio_35_39, l.age_40_44_female AS female_labor_ratio_40_44,
       round(f.mean_age_childbearing, 1) AS mean_age_childbearing,
       round(f.mean_age_first_childbearing, 1) AS mean_age_first_childbearing,
       round(o.home_ownership_rate, 2) AS home_ownership_rate,
       k.total_school_nums, k.public_school_nums, k.total_children, k.public_children,
       c.private_childcare_center, c.public_to_private_childcare_center
FROM spine s
LEFT JOIN family_budget_ingest b ON b.year = s.year AND b.county = s.county
LEFT JOIN unemployment_ingest u ON u.year = s.year AND u.area = s.county
LEFT JOIN (SELECT * FROM house_burden_ingest WHERE season = 4) h ON h.year = s.year AND h.city = s.county
LEFT JOIN labor_force_ingest l ON l.year = s.year AND l.area = s.county
LEFT JOIN fertility_ingest f ON f.year = s.year AND f.county = s.county
LEFT JOIN home_ownership_ingest o ON o.year = s.year AND o.county = s.county
LEFT JOIN kindergarten_counts_ingest k ON k.year = s.year AND k.county = s.county
LEFT JOIN childcare_ingest c ON c.year - 1911 = s.year AND c.city = s.county
)
SELECT 'segisData.csv' AS name, count(*) AS rows, 17 AS columns FROM town
UNION ALL
SELECT 'countyData.csv', count(*), 21 FROM county
