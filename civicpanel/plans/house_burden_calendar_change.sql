-- Quarterly price-to-income and mortgage burden with the change from the same quarter a year earlier.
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
ch AS (SELECT a.file, a.year, a.season, a.city, a.x, round_even(a.x - b.x, 4) AS d
       FROM w a LEFT JOIN w b ON a.file = b.file AND a.city = b.city AND b.year = a.year - 1 AND b.season = a.season)
SELECT p.year, p.season, p.city, p.x AS pir, p.d AS year_change_pir, m.x AS mbr, m.d AS year_change_mbr
FROM ch p JOIN ch m ON p.year = m.year AND p.season = m.season AND p.city = m.city
WHERE p.file = '房價所得比.csv' AND m.file = '貸款負擔率.csv'
