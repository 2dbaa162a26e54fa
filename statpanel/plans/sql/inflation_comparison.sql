-- Monthly inflation paths of areas and forecasts compounded on one calendar.
WITH fr AS (
    SELECT trim(variable) AS variable, reference, vintage, file_row, period, period_label, median,
           row_number() OVER (PARTITION BY trim(variable), reference, vintage ORDER BY file_row) AS rn
    FROM (SELECT DISTINCT * FROM forecast_rows) AS forecast_rows
), firsts AS (SELECT * FROM fr WHERE rn = 1), ranked_c AS (
    SELECT v.*, row_number() OVER (
        PARTITION BY period, area_id, subdivision_id
        ORDER BY release_date DESC, loaded_at DESC, value DESC NULLS LAST, region_id DESC) AS rn
    FROM cpi_values v
), gl AS (SELECT area_id, period, value FROM ranked_c
          WHERE rn = 1 AND subdivision_id = 1 AND area_id BETWEEN 1 AND 7),
mom AS (SELECT 'area_' || c.area_id AS series, c.period,
               CASE WHEN p.value <> 0 THEN 100 * (c.value / p.value - 1) END AS rate_pct
        FROM gl c LEFT JOIN gl p ON p.area_id = c.area_id
            AND p.period = CAST(c.period - INTERVAL 1 MONTH AS DATE)),
fc0 AS (SELECT period, median, row_number() OVER (PARTITION BY period ORDER BY vintage DESC) AS rk
        FROM firsts WHERE variable = 'Precios minoristas (IPC nivel general)'
          AND reference = 'var. % mensual' AND period IS NOT NULL),
rates AS (SELECT * FROM mom UNION ALL SELECT 'forecast', period, median FROM fc0 WHERE rk = 1),
bounds AS (SELECT greatest((SELECT min(period) FROM fc0), DATE '2017-01-01') AS s,
                  (SELECT max(period) FROM gl WHERE area_id = 1 AND value IS NOT NULL) AS e),
names(series) AS (VALUES ('area_1'), ('area_2'), ('area_3'), ('area_4'), ('area_5'), ('area_6'),
                         ('area_7'), ('forecast')),
spine AS (SELECT n.series, CAST(m AS DATE) AS period FROM names n, bounds b,
          unnest(generate_series(b.s, b.e, INTERVAL 1 MONTH)) t(m) WHERE b.s <= b.e),
path AS (SELECT s.series, s.period, r.rate_pct FROM spine s LEFT JOIN rates r USING (series, period))
SELECT a.series, a.period, a.rate_pct,
       CASE WHEN a.rate_pct IS NOT NULL THEN (exp(sum(ln(1 + b.rate_pct / 100))) - 1) * 100 END
           AS compounded_pct
FROM path a LEFT JOIN path b ON b.series = a.series AND b.period <= a.period AND b.rate_pct IS NOT NULL
GROUP BY a.series, a.period, a.rate_pct
