-- Median house-and-land sale price per town and year over each serial's latest report.
WITH l AS (SELECT * FROM real_price_immovables
           QUALIFY row_number() OVER (PARTITION BY serial_no ORDER BY reported_at DESC) = 1),
k AS (SELECT translate(regexp_replace(city, '[\s\x{3000}]', '', 'g'), '台巿', '臺市') AS c0,
             translate(regexp_replace(township, '[\s\x{3000}]', '', 'g'), '台巿', '臺市') AS town,
             TRY_CAST(substr(transaction_day, 1, 3) AS INTEGER) AS year, total_price
      FROM l WHERE transaction_sign IN ('房地(土地+建物)', '房地(土地+建物)+車位') AND township IS NOT NULL),
known AS (SELECT DISTINCT countyname FROM postal_code)
SELECT CASE WHEN c0 LIKE '%縣' AND c0 NOT IN (SELECT countyname FROM known)
                 AND (left(c0, length(c0) - 1) || '市') IN (SELECT countyname FROM known)
            THEN left(c0, length(c0) - 1) || '市' ELSE c0 END AS county,
       town, year, median(total_price) AS house_median_price, count(total_price) AS count_nums
FROM k WHERE year IS NOT NULL GROUP BY ALL
