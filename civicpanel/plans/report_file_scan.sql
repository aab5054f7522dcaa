-- One row per report file with year and subject from its name.
SELECT file, TRY_CAST(regexp_extract(file, '^(\d+)', 1) AS INTEGER) AS year,
       regexp_replace(regexp_replace(file, '^\d+年?', ''), '\.[^.]*$', '') AS subject,
       CAST(count(DISTINCT sheet_idx) AS INTEGER) AS sheets, count(*) AS cells
FROM report_cells GROUP BY file
