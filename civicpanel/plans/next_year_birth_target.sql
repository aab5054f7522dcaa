-- Next observed year's town birth rate and whether it rises.
WITH d AS (SELECT DISTINCT * FROM demographic),
s AS (
  SELECT CAST(regexp_extract(info_time, '^(\d+)', 1) AS INTEGER) AS year, county_id, county,
         CASE WHEN length(town_id) = 7 THEN '0' || town_id ELSE town_id END AS town_id, town,
         coalesce(round(sum(column52) / nullif(sum(column2), 0) * 1000, 4), 0) AS birth_rate
  FROM d GROUP BY ALL
)
SELECT year, county_id, town_id, county, town, birth_rate,
       lead(birth_rate) OVER (PARTITION BY county_id, town_id ORDER BY year) AS next_birth_rate,
       CASE WHEN lead(birth_rate) OVER (PARTITION BY county_id, town_id ORDER BY year) > birth_rate
            THEN 1 ELSE 0 END AS next_rise
FROM s
