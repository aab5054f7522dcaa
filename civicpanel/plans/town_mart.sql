-- Town-year counts up to year 108 with the town's zip code.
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
