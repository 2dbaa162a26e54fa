-- Effective price rows with the names of their region and hierarchy levels.
WITH ranked AS (
    SELECT v.*, row_number() OVER (
        PARTITION BY period, area_id, subdivision_id
        ORDER BY release_date DESC, loaded_at DESC, value DESC NULLS LAST, region_id DESC) AS rn
    FROM cpi_values v
)
SELECT r.period, r.area_id, r.subdivision_id, g.region_name AS region,
       (SELECT min(c.name) FROM cpi_hierarchy c WHERE c.is_headline AND c.category_id = h.category_id) AS category,
       d.name AS division, h.name AS subdivision, r.value
FROM ranked r JOIN cpi_hierarchy h ON h.subdivision_id = r.subdivision_id
JOIN (SELECT DISTINCT region_id, region_name FROM geo) g ON g.region_id = r.region_id
LEFT JOIN (SELECT division_id, name, row_number() OVER (PARTITION BY division_id ORDER BY subdivision_id) AS k
           FROM cpi_hierarchy WHERE division_id IS NOT NULL) d ON d.division_id = h.division_id AND d.k = 1
WHERE r.rn = 1
