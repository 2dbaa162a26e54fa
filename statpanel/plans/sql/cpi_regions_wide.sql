-- General level with one column per area.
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
), gl AS (SELECT * FROM eff WHERE subdivision_id = 1 AND area_id BETWEEN 1 AND 7)
SELECT period,
       max(CASE WHEN area_id = 1 THEN value END) AS area_1,
       max(CASE WHEN area_id = 2 THEN value END) AS area_2,
       max(CASE WHEN area_id = 3 THEN value END) AS area_3,
       max(CASE WHEN area_id = 4 THEN value END) AS area_4,
       max(CASE WHEN area_id = 5 THEN value END) AS area_5,
       max(CASE WHEN area_id = 6 THEN value END) AS area_6,
       max(CASE WHEN area_id = 7 THEN value END) AS area_7
FROM gl GROUP BY period
