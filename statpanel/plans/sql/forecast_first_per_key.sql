-- Nearest-horizon row of every survey vintage and variable.
WITH fr AS (
    SELECT trim(variable) AS variable, reference, vintage, file_row, period, period_label, median,
           row_number() OVER (PARTITION BY trim(variable), reference, vintage ORDER BY file_row) AS rn
    FROM (SELECT DISTINCT * FROM forecast_rows) AS forecast_rows
), firsts AS (SELECT * FROM fr WHERE rn = 1)
SELECT variable, reference, vintage, file_row, period, period_label, median FROM firsts
