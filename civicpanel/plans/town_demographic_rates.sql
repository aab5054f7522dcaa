-- Town-year population sums and fourteen rates as ratios of village sums.
WITH d AS (SELECT DISTINCT * FROM demographic),
v AS (
  SELECT CAST(regexp_extract(info_time, '^(\d+)', 1) AS INTEGER) AS year, county_id, county,
         CASE WHEN length(town_id) = 7 THEN '0' || town_id ELSE town_id END AS town_id, town, d.*
  EXCLUDE (info_time, county_id, county, town_id, town, village, v_id)
  FROM d
),
s AS (
  SELECT year, county_id, county, town_id, town,
         sum(column2) AS population, sum(column52) AS births_nums, sum(column59) AS deaths_nums,
         sum(column66) AS immigration_nums, sum(column67) AS migration_nums,
         sum(column60) AS married_pairs, sum(column62) AS divorce_pairs,
         sum(column108 + column109 + column110) AS age_0_2_population,
         sum(column111 + column112 + column113 + column114) AS age_3_6_population,
         sum(column33) AS c33, sum(column34) AS c34, sum(column35) AS c35,
         sum(column68) AS c68, sum(column69) AS c69, sum(column82) AS c82,
         sum(column52 - column59) AS nat, sum(column66 - column67) AS soc
  FROM v GROUP BY ALL
)
SELECT year, county_id, county, town_id, town,
       coalesce(population, 0) AS population, coalesce(births_nums, 0) AS births_nums,
       coalesce(deaths_nums, 0) AS deaths_nums, coalesce(immigration_nums, 0) AS immigration_nums,
       coalesce(migration_nums, 0) AS migration_nums, coalesce(married_pairs, 0) AS married_pairs,
       coalesce(divorce_pairs, 0) AS divorce_pairs, coalesce(age_0_2_population, 0) AS age_0_2_population,
       coalesce(age_3_6_population, 0) AS age_3_6_population,
       coalesce(round(births_nums / nullif(population, 0) * 1000, 4), 0) AS birth_rate,
       coalesce(round(deaths_nums / nullif(population, 0) * 1000, 4), 0) AS death_rate,
       coalesce(round((immigration_nums - c68) / nullif(population, 0) * 1000, 4), 0) AS immigration_rate,
       coalesce(round((migration_nums - c69) / nullif(population, 0) * 1000, 4), 0) AS migration_rate,
       coalesce(round(nat / nullif(population, 0) * 1000, 4), 0) AS nature_increase_rate,
       coalesce(round(soc / nullif(population, 0) * 1000, 4), 0) AS social_increase_rate,
       coalesce(round(c33 / nullif(population, 0) * 100, 4), 0) AS toddler_population,
       coalesce(round(c34 / nullif(population, 0) * 100, 4), 0) AS worker_population,
       coalesce(round(c35 / nullif(population, 0) * 100, 4), 0) AS elderly_population,
       coalesce(round(c82 / nullif(population, 0) * 100, 4), 0) AS aboriginal_population_ratio,
       coalesce(round(c33 / nullif(c34, 0) * 100, 4), 0) AS child_dependency_ratio,
       coalesce(round(c35 / nullif(c34, 0) * 100, 4), 0) AS old_age_dependency_ratio,
       coalesce(round(married_pairs / nullif(population, 0) * 1000, 2), 0) AS married_rate,
       coalesce(round(divorce_pairs / nullif(population, 0) * 1000, 2), 0) AS divorce_rate
FROM s
