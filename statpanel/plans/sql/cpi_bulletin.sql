-- Latest general-level changes per area, cut toward zero to one decimal.
WITH ranked AS (
    SELECT v.*, row_number() OVER (
        PARTITION BY period, area_id, subdivision_id
        ORDER BY release_date DESC, loaded_at DESC, value DESC NULLS LAST, region_id DESC) AS rn
    FROM cpi_values v
), eff AS (
    SELECT e.period, e.area_id, e.region_id, h.category_id, h.division_id, e.subdivision_id,
           e.value, e.release_date, h.is_headline, h.name
    FROM ranked e JOIN cpi_hierarchy h USING (subdivision_id)
    WHERE e.rn = 1
), gl AS (SELECT * FROM eff WHERE subdivision_id = 1 AND area_id BETWEEN 1 AND 7),
latest AS (SELECT area_id, max(period) AS period FROM gl WHERE value IS NOT NULL GROUP BY area_id)
SELECT c.area_id, c.period, c.value,
       CAST(trunc(CAST(round(CASE WHEN m.value <> 0 THEN 100 * (c.value / m.value - 1) END, 9) AS DECIMAL(38, 9)) * 10) / 10 AS DOUBLE) AS mom_pct,
       CAST(trunc(CAST(round(CASE WHEN y.value <> 0 THEN 100 * (c.value / y.value - 1) END, 9) AS DECIMAL(38, 9)) * 10) / 10 AS DOUBLE) AS yoy_pct,
       CAST(trunc(CAST(round(CASE WHEN d.value <> 0 THEN 100 * (c.value / d.value - 1) END, 9) AS DECIMAL(38, 9)) * 10) / 10 AS DOUBLE) AS ytd_pct
FROM gl c JOIN latest l ON l.area_id = c.area_id AND l.period = c.period
    LEFT JOIN gl m ON m.area_id = c.area_id AND m.period = CAST(c.period - INTERVAL 1 MONTH AS DATE)
    LEFT JOIN gl y ON y.area_id = c.area_id AND y.period = CAST(c.period - INTERVAL 12 MONTH AS DATE)
    LEFT JOIN gl d ON d.area_id = c.area_id AND d.period = make_date(year(c.period) - 1, 12, 1)
