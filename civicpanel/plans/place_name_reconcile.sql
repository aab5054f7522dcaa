-- Raw county and town spellings mapped to the zip directory's names.
WITH known AS (SELECT DISTINCT countyname FROM postal_code),
rf AS (SELECT DISTINCT file FROM report_cells
       WHERE row = 1 AND col = 0 AND regexp_replace(value, '[\s\x{3000}]', '', 'g') IN ('地區', '縣市') AND file <> 'fertility_rates.xlsx'),
raw AS (SELECT DISTINCT 'sales' AS source, city AS raw_county, township AS raw_town FROM real_price_immovables
        UNION ALL
        SELECT DISTINCT 'reports', value, CAST(NULL AS VARCHAR) FROM report_cells
        WHERE file IN (SELECT file FROM rf) AND col = 0 AND row >= 2 AND NOT starts_with(regexp_replace(value, '[\s\x{3000}]', '', 'g'), '資料來源')),
c AS (SELECT *, translate(regexp_replace(raw_county, '[\s\x{3000}]', '', 'g'), '台巿', '臺市') AS a,
             translate(regexp_replace(raw_town, '[\s\x{3000}]', '', 'g'), '台巿', '臺市') AS t FROM raw),
c2 AS (SELECT *, CASE WHEN a LIKE '%縣' AND a NOT IN (SELECT countyname FROM known)
                 AND (left(a, length(a) - 1) || '市') IN (SELECT countyname FROM known)
            THEN left(a, length(a) - 1) || '市' ELSE a END AS cc FROM c),
c3 AS (SELECT source, raw_county, raw_town, t, CASE WHEN cc IN (SELECT countyname FROM known) THEN cc END AS county FROM c2)
SELECT source, raw_county, raw_town, county, p.townname AS town,
       county IS NOT NULL AND (raw_town IS NULL OR p.townname IS NOT NULL) AS matched
FROM c3 LEFT JOIN (SELECT DISTINCT countyname, townname FROM postal_code) p
  ON p.countyname = c3.county AND p.townname = c3.t
