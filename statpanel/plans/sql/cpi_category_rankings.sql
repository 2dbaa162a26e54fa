-- Headline categories ranked by each change independently, side by side.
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
), heads AS (SELECT * FROM eff WHERE is_headline AND area_id BETWEEN 1 AND 7),
bp AS (SELECT area_id, max(period) AS period FROM eff
       WHERE subdivision_id = 1 AND value IS NOT NULL AND area_id BETWEEN 1 AND 7 GROUP BY area_id),
ch AS (
    SELECT c.area_id, c.name,
           CASE WHEN m.value <> 0 THEN 100 * (c.value / m.value - 1) END AS mom, CASE WHEN y.value <> 0 THEN 100 * (c.value / y.value - 1) END AS yoy,
           CASE WHEN d.value <> 0 THEN 100 * (c.value / d.value - 1) END AS ytd
    FROM heads c JOIN bp ON bp.area_id = c.area_id AND bp.period = c.period
    LEFT JOIN heads m ON m.area_id = c.area_id AND m.subdivision_id = c.subdivision_id AND m.period = CAST(c.period - INTERVAL 1 MONTH AS DATE)
    LEFT JOIN heads y ON y.area_id = c.area_id AND y.subdivision_id = c.subdivision_id AND y.period = CAST(c.period - INTERVAL 12 MONTH AS DATE)
    LEFT JOIN heads d ON d.area_id = c.area_id AND d.subdivision_id = c.subdivision_id AND d.period = make_date(year(c.period) - 1, 12, 1)
    WHERE c.category_id BETWEEN 2 AND 13
),
r AS (
    SELECT area_id, name, mom, yoy, ytd,
        row_number() OVER (PARTITION BY area_id ORDER BY mom DESC NULLS LAST, name COLLATE "C") AS r_mom,
        row_number() OVER (PARTITION BY area_id ORDER BY yoy DESC NULLS LAST, name COLLATE "C") AS r_yoy,
        row_number() OVER (PARTITION BY area_id ORDER BY ytd DESC NULLS LAST, name COLLATE "C") AS r_ytd
    FROM ch
)
SELECT a.area_id, CAST(a.r_mom AS INTEGER) AS rank,
       a.name AS mom_category, CAST(trunc(CAST(round(a.mom, 9) AS DECIMAL(38, 9)) * 10) / 10 AS DOUBLE) AS mom_pct,
       b.name AS yoy_category, CAST(trunc(CAST(round(b.yoy, 9) AS DECIMAL(38, 9)) * 10) / 10 AS DOUBLE) AS yoy_pct,
       c.name AS ytd_category, CAST(trunc(CAST(round(c.ytd, 9) AS DECIMAL(38, 9)) * 10) / 10 AS DOUBLE) AS ytd_pct
FROM r a JOIN r b ON b.area_id = a.area_id AND b.r_yoy = a.r_mom
         JOIN r c ON c.area_id = a.area_id AND c.r_ytd = a.r_mom
