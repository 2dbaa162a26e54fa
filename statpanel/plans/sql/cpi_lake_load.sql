-- Effective price panel: latest release, then latest load, then largest value.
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
)
SELECT period, area_id, region_id, category_id, division_id, subdivision_id, value, release_date
FROM eff
