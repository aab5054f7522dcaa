-- Distinct village-year rows with any null, naming the null columns in table order.
WITH d AS (SELECT DISTINCT * FROM demographic),
m AS (
  SELECT info_time, v_id,
         list_filter([
           CASE WHEN info_time IS NULL THEN 'info_time' END, CASE WHEN county_id IS NULL THEN 'county_id' END,
           CASE WHEN county IS NULL THEN 'county' END, CASE WHEN town_id IS NULL THEN 'town_id' END,
           CASE WHEN town IS NULL THEN 'town' END, CASE WHEN village IS NULL THEN 'village' END,
           CASE WHEN v_id IS NULL THEN 'v_id' END,
           CASE WHEN column2 IS NULL THEN 'column2' END, CASE WHEN column7 IS NULL THEN 'column7' END,
           CASE WHEN column11 IS NULL THEN 'column11' END, CASE WHEN column33 IS NULL THEN 'column33' END,
           CASE WHEN column34 IS NULL THEN 'column34' END, CASE WHEN column35 IS NULL THEN 'column35' END,
           CASE WHEN column52 IS NULL THEN 'column52' END, CASE WHEN column59 IS NULL THEN 'column59' END,
           CASE WHEN column60 IS NULL THEN 'column60' END, CASE WHEN column62 IS NULL THEN 'column62' END,
           CASE WHEN column66 IS NULL THEN 'column66' END, CASE WHEN column67 IS NULL THEN 'column67' END,
           CASE WHEN column68 IS NULL THEN 'column68' END, CASE WHEN column69 IS NULL THEN 'column69' END,
           CASE WHEN column73 IS NULL THEN 'column73' END, CASE WHEN column82 IS NULL THEN 'column82' END,
           CASE WHEN column108 IS NULL THEN 'column108' END, CASE WHEN column109 IS NULL THEN 'column109' END,
           CASE WHEN column110 IS NULL THEN 'column110' END, CASE WHEN column111 IS NULL THEN 'column111' END,
           CASE WHEN column112 IS NULL THEN 'column112' END, CASE WHEN column113 IS NULL THEN 'column113' END,
           CASE WHEN column114 IS NULL THEN 'column114' END], lambda x: x IS NOT NULL) AS missing
  FROM d
)
SELECT info_time, v_id, missing, CAST(len(missing) AS INTEGER) AS n_missing FROM m WHERE len(missing) > 0
