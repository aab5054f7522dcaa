-- Town-year median house price on the full town spine, county figures copied and gaps carried forward.
WITH l AS (SELECT * FROM real_price_immovables
           QUALIFY row_number() OVER (PARTITION BY serial_no ORDER BY reported_at DESC) = 1),
known AS (SELECT DISTINCT countyname FROM postal_code),
k0 AS (SELECT translate(regexp_replace(city, '[\s\x{3000}]', '', 'g'), '台巿', '臺市') AS a, translate(regexp_replace(township, '[\s\x{3000}]', '', 'g'), '台巿', '臺市') AS town,
              township, TRY_CAST(substr(transaction_day, 1, 3) AS INTEGER) AS year, total_price
       FROM l WHERE transaction_sign IN ('房地(土地+建物)', '房地(土地+建物)+車位')),
k AS (SELECT CASE WHEN a LIKE '%縣' AND a NOT IN (SELECT countyname FROM known)
                 AND (left(a, length(a) - 1) || '市') IN (SELECT countyname FROM known)
            THEN left(a, length(a) - 1) || '市' ELSE a END AS county, town, township, year, total_price FROM k0 WHERE year IS NOT NULL),
tm AS (SELECT county, town, year, median(total_price) AS m FROM k WHERE township IS NOT NULL GROUP BY ALL),
townless AS (SELECT county FROM k GROUP BY county HAVING count(township) = 0),
cm AS (SELECT county, year, median(total_price) AS m FROM k
       WHERE county IN (SELECT county FROM townless) AND total_price IS NOT NULL GROUP BY ALL),
sp AS (SELECT s.county, s.town, CAST(t.y AS INTEGER) AS year
       FROM (SELECT DISTINCT county, town FROM demographic) s, range(103, 110) AS t(y)),
j AS (SELECT sp.county, sp.town, sp.year, tm.m AS own, coalesce(tm.m, cm.m) AS v
      FROM sp LEFT JOIN tm ON tm.county = sp.county AND tm.town = sp.town AND tm.year = sp.year
              LEFT JOIN cm ON cm.county = sp.county AND cm.year = sp.year),
f AS (SELECT county, town, year, own,
             last_value(v IGNORE NULLS) OVER (PARTITION BY county, town ORDER BY year
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS house_median_price
      FROM j)
SELECT county, town, year, house_median_price, own IS NULL AND house_median_price IS NOT NULL AS filled FROM f
