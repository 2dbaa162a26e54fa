-- Basket deflator per region, month and retail measure.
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
), basket(measure, subdivision_id, fixed_area) AS (VALUES
    ('total', 1, NULL), ('other', 1, NULL), ('drinks', 13, NULL), ('drinks', 15, NULL),
    ('groceries', 4, NULL), ('groceries', 7, NULL), ('groceries', 10, NULL), ('bakery', 4, NULL),
    ('dairy', 6, NULL), ('meat', 5, NULL), ('produce', 9, NULL), ('prepared_food', 43, NULL),
    ('cleaning', 26, NULL), ('cleaning', 45, NULL), ('clothing', 17, NULL), ('electronics', 38, 2)),
rp AS (SELECT DISTINCT CAST(area_id AS INTEGER) AS region_id, period FROM eff WHERE area_id BETWEEN 2 AND 7),
defl AS (
    SELECT rp.region_id, rp.period, b.measure,
           CASE WHEN count(e.value) = count(*) THEN avg(e.value) END AS deflator
    FROM rp, basket b
    LEFT JOIN eff e ON e.area_id = COALESCE(b.fixed_area, rp.region_id)
        AND e.subdivision_id = b.subdivision_id AND e.period = rp.period
    GROUP BY rp.region_id, rp.period, b.measure
)
SELECT region_id, period, measure, deflator FROM defl
