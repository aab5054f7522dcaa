-- Town-year density pooled from village populations and implied areas.
WITH d AS (SELECT DISTINCT * FROM demographic)
SELECT CAST(regexp_extract(info_time, '^(\d+)', 1) AS INTEGER) AS year, county, town,
       sum(column2) / nullif(sum(CASE WHEN column7 <> 0 THEN column2 / column7 END), 0) AS density
FROM d GROUP BY ALL
