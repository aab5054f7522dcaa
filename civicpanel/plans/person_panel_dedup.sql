-- Distinct person-year rows, flagging person-years recorded with different contents.
WITH d AS (SELECT DISTINCT * FROM simulation)
SELECT *, count(*) OVER (PARTITION BY person_sn, year) > 1 AS conflict FROM d
