-- Female labour participation per county and single year of age 15-44 in year 108.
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
  FROM a_t GROUP BY file, row, a),
labour AS (SELECT m.area, a.age_15_19_female, a.age_20_24_female, a.age_25_29_female, a.age_30_34_female, a.age_35_39_female, a.age_40_44_female FROM m_out m LEFT JOIN a_out a USING (year, area) WHERE m.year = 108)
SELECT area AS county, CAST(unnest(generate_series(15, 19)) AS INTEGER) AS age, age_15_19_female AS female_labor_ratio FROM labour
UNION ALL
SELECT area AS county, CAST(unnest(generate_series(20, 24)) AS INTEGER) AS age, age_20_24_female AS female_labor_ratio FROM labour
UNION ALL
SELECT area AS county, CAST(unnest(generate_series(25, 29)) AS INTEGER) AS age, age_25_29_female AS female_labor_ratio FROM labour
UNION ALL
SELECT area AS county, CAST(unnest(generate_series(30, 34)) AS INTEGER) AS age, age_30_34_female AS female_labor_ratio FROM labour
UNION ALL
SELECT area AS county, CAST(unnest(generate_series(35, 39)) AS INTEGER) AS age, age_35_39_female AS female_labor_ratio FROM labour
UNION ALL
SELECT area AS county, CAST(unnest(generate_series(40, 44)) AS INTEGER) AS age, age_40_44_female AS female_labor_ratio FROM labour
