-- Married women aged 18-40 per village and year and the share with a child.
WITH s AS (SELECT DISTINCT * FROM simulation),
c AS (SELECT year,
             CASE WHEN length(replace(addr_village_cd, '-', '')) = 10 THEN '0' || replace(addr_village_cd, '-', '')
                  ELSE replace(addr_village_cd, '-', '') END AS addr_village_cd, child_cnt
      FROM s WHERE gender_cd = 2 AND marriage_cd = 2 AND child_cnt IS NOT NULL
        AND (year + 1911 - year(birthday_date)) BETWEEN 18 AND 40)
SELECT year, addr_village_cd, count(*) AS women, count(*) FILTER (WHERE child_cnt > 0) AS with_child,
       round(count(*) FILTER (WHERE child_cnt > 0) / count(*), 4) AS share
FROM c GROUP BY ALL
