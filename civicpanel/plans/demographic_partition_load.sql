-- Village-year counts with repaired codes, copies removed.
WITH d AS (SELECT DISTINCT * FROM demographic)
SELECT CAST(regexp_extract(info_time, '^(\d+)', 1) AS INTEGER) AS year, county_id, county,
       CASE WHEN length(town_id) = 7 THEN '0' || town_id ELSE town_id END AS town_id, town, village,
       CASE WHEN length(replace(v_id, '-', '')) = 10 THEN '0' || replace(v_id, '-', '') ELSE replace(v_id, '-', '') END AS village_cd, column2, column7, column11, column33, column34, column35, column52, column59, column60, column62, column66, column67, column68, column69, column73, column82, column108, column109, column110, column111, column112, column113, column114
FROM d
