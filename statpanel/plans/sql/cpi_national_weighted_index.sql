-- Weighted sum of the six regional headline indices (weights not normalised).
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
), wts(area_id, weight) AS (VALUES (2, 0.447), (3, 0.342), (4, 0.045), (5, 0.069), (6, 0.052), (7, 0.046)),
reg AS (SELECT e.period, e.subdivision_id, e.value, w.weight FROM eff e JOIN wts w ON w.area_id = e.area_id
        WHERE e.is_headline)
SELECT period, subdivision_id,
       CASE WHEN count(value) = 6 THEN sum(value * weight) END AS value
FROM reg GROUP BY period, subdivision_id
