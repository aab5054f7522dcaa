-- Microdata village codes that no published village carries.
WITH known AS (SELECT DISTINCT CASE WHEN length(replace(v_id, '-', '')) = 10 THEN '0' || replace(v_id, '-', '')
                                    ELSE replace(v_id, '-', '') END AS v FROM demographic),
s AS (SELECT person_sn, year,
             CASE WHEN length(replace(addr_village_cd, '-', '')) = 10 THEN '0' || replace(addr_village_cd, '-', '')
                  ELSE replace(addr_village_cd, '-', '') END AS v FROM simulation)
SELECT v AS addr_village_cd, count(*) AS rows, count(DISTINCT person_sn) AS persons,
       list_sort(list(DISTINCT year)) AS years
FROM s WHERE v NOT IN (SELECT v FROM known) GROUP BY v
