-- County-year population, births, deaths, children 0-2 and four crude rates.
WITH d AS (SELECT DISTINCT * FROM demographic),
s AS (
  SELECT CAST(regexp_extract(info_time, '^(\d+)', 1) AS INTEGER) AS year, county_id, county,
         sum(column2) AS population, sum(column52) AS births_nums, sum(column59) AS deaths_nums,
         sum(column108 + column109 + column110) AS age_0_2_population,
         sum(column66) AS c66, sum(column67) AS c67, sum(column68) AS c68, sum(column69) AS c69
  FROM d GROUP BY ALL
)
SELECT year, county_id, county, population, births_nums, deaths_nums, age_0_2_population,
       round(births_nums / nullif(population, 0) * 1000, 4) AS birth_rate,
       round(deaths_nums / nullif(population, 0) * 1000, 4) AS death_rate,
       round((c66 - c68) / nullif(population, 0) * 1000, 4) AS immigration_rate,
       round((c67 - c69) / nullif(population, 0) * 1000, 4) AS migration_rate
FROM s
