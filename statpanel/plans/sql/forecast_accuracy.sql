-- Errors of the surveyed monthly inflation forecasts by months ahead.
WITH cpi AS (
    SELECT period, value FROM (
        SELECT *, row_number() OVER (PARTITION BY period ORDER BY release_date DESC, loaded_at DESC, value DESC NULLS LAST) AS rn
        FROM cpi_values WHERE area_id = 1 AND subdivision_id = 1 AND EXISTS (FROM cpi_hierarchy WHERE subdivision_id = 1))
    WHERE rn = 1
), published AS (
    SELECT n.period, 100 * (n.value / b.value - 1) AS rate FROM cpi n
    JOIN cpi b ON b.period = n.period - INTERVAL 1 MONTH WHERE b.value <> 0 AND n.value IS NOT NULL
), errors AS (
    SELECT date_diff('month', f.vintage, f.period)::INT AS horizon, f.median - p.rate AS error
    FROM forecast_rows f JOIN published p ON p.period = f.period
    WHERE trim(f.variable) = 'Precios minoristas (IPC nivel general)' AND f.reference = 'var. % mensual' AND f.median IS NOT NULL
)
SELECT horizon, count(*) AS forecasts, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error,
       sqrt(avg(error * error)) AS root_mean_square_error
FROM errors GROUP BY horizon
