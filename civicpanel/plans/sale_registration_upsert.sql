-- Cleaned sales: each serial's latest report with repaired names and a parsed date.
WITH l AS (SELECT * FROM real_price_immovables
           QUALIFY row_number() OVER (PARTITION BY serial_no ORDER BY reported_at DESC) = 1),
known AS (SELECT DISTINCT countyname FROM postal_code),
k AS (SELECT serial_no, translate(regexp_replace(city, '[\s\x{3000}]', '', 'g'), '台巿', '臺市') AS a,
             translate(regexp_replace(township, '[\s\x{3000}]', '', 'g'), '台巿', '臺市') AS town, transaction_sign,
             CASE WHEN regexp_matches(transaction_day, '^\d{7}$')
                  THEN CAST(try_strptime(CAST(CAST(substr(transaction_day, 1, 3) AS INTEGER) + 1911 AS VARCHAR)
                                         || substr(transaction_day, 4, 4), '%Y%m%d') AS DATE) END AS transaction_date,
             total_price, reported_at
      FROM l),
s AS (SELECT serial_no,
             CASE WHEN a LIKE '%縣' AND a NOT IN (SELECT countyname FROM known)
                       AND (left(a, length(a) - 1) || '市') IN (SELECT countyname FROM known)
                  THEN left(a, length(a) - 1) || '市' ELSE a END AS county,
             town, transaction_sign, transaction_date, total_price, reported_at
      FROM k)
SELECT * FROM s
