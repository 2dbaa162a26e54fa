-- Sub-regional levels after 2023-12 from the parent region's level and a six-month ratio.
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
), gl AS (SELECT * FROM eff WHERE subdivision_id = 1),
targets AS (SELECT area_id, min(region_id) AS driver FROM gl WHERE area_id > 7 GROUP BY area_id),
pairs AS (
    SELECT t.area_id, g.period, g.value AS tv, d.value AS dv,
           row_number() OVER (PARTITION BY t.area_id ORDER BY g.period DESC) AS rn
    FROM targets t JOIN gl g ON g.area_id = t.area_id
    JOIN gl d ON d.area_id = t.driver AND d.period = g.period
    WHERE g.period <= DATE '2023-12-01' AND g.value IS NOT NULL AND d.value IS NOT NULL
), base AS (SELECT area_id, sum(tv) AS ts, sum(dv) AS ds FROM pairs WHERE rn <= 6 GROUP BY area_id)
SELECT t.area_id, d.period, d.value AS driver_value, o.value AS observed_value,
       CASE WHEN b.ds <> 0 AND d.value IS NOT NULL THEN d.value * b.ts / b.ds END AS estimated_value
FROM targets t JOIN gl d ON d.area_id = t.driver AND d.period > DATE '2023-12-01'
LEFT JOIN gl o ON o.area_id = t.area_id AND o.period = d.period
LEFT JOIN base b ON b.area_id = t.area_id
