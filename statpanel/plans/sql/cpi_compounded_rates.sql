-- Month-on-month change and its running compounded product per series.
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
), ch AS (
    SELECT c.area_id, c.subdivision_id, c.period,
           CASE WHEN m.value <> 0 THEN 100 * (c.value / m.value - 1) END AS mom_pct
    FROM eff c LEFT JOIN eff m ON m.area_id = c.area_id AND m.subdivision_id = c.subdivision_id
        AND m.period = CAST(c.period - INTERVAL 1 MONTH AS DATE)
)
SELECT a.area_id, a.subdivision_id, a.period, a.mom_pct,
       CASE WHEN a.mom_pct IS NOT NULL THEN
           (exp(sum(ln(1 + b.mom_pct / 100))) - 1) * 100 END AS compounded_pct
FROM ch a LEFT JOIN ch b ON b.area_id = a.area_id AND b.subdivision_id = a.subdivision_id
    AND b.period <= a.period AND b.mom_pct IS NOT NULL
GROUP BY a.area_id, a.subdivision_id, a.period, a.mom_pct
