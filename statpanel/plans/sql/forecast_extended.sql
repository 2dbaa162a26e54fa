-- Nearest-horizon forecasts plus the latest vintage's next month.
WITH fr AS (
    SELECT trim(variable) AS variable, reference, vintage, file_row, period, period_label, median,
           row_number() OVER (PARTITION BY trim(variable), reference, vintage ORDER BY file_row) AS rn
    FROM (SELECT DISTINCT * FROM forecast_rows) AS forecast_rows
), firsts AS (SELECT * FROM fr WHERE rn = 1), lv AS (SELECT variable, reference, max(vintage) AS vintage FROM fr GROUP BY ALL),
second AS (SELECT f.* FROM fr f JOIN lv USING (variable, reference, vintage) WHERE f.rn = 2),
ext AS (
    SELECT variable, reference, vintage, FALSE AS is_extension, file_row, period, median FROM firsts
    UNION ALL
    SELECT s.variable, s.reference, s.vintage, TRUE, s.file_row,
           CAST(f.period + INTERVAL 1 MONTH AS DATE), s.median
    FROM second s JOIN firsts f USING (variable, reference, vintage)
)
SELECT variable, reference, vintage, is_extension, file_row, period, median FROM ext
