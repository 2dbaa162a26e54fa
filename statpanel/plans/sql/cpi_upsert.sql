-- Batch loaded since 2024 upserted into the panel loaded before.
WITH ranked_t AS (
    SELECT v.*, row_number() OVER (
        PARTITION BY period, area_id, subdivision_id
        ORDER BY release_date DESC, loaded_at DESC, value DESC NULLS LAST, region_id DESC) AS rn
    FROM cpi_values v WHERE loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
), eff_t AS (
    SELECT e.period, e.area_id, e.region_id, h.category_id, h.division_id, e.subdivision_id,
           e.value, e.release_date, h.is_headline, h.name
    FROM ranked_t e JOIN cpi_hierarchy h USING (subdivision_id)
    WHERE e.rn = 1
),
ranked_b AS (
    SELECT v.*, row_number() OVER (
        PARTITION BY period, area_id, subdivision_id
        ORDER BY release_date DESC, loaded_at DESC, value DESC NULLS LAST, region_id DESC) AS rn
    FROM cpi_values v WHERE loaded_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
), eff_b AS (
    SELECT e.period, e.area_id, e.region_id, h.category_id, h.division_id, e.subdivision_id,
           e.value, e.release_date, h.is_headline, h.name
    FROM ranked_b e JOIN cpi_hierarchy h USING (subdivision_id)
    WHERE e.rn = 1
)
SELECT COALESCE(b.period, t.period) AS period, COALESCE(b.area_id, t.area_id) AS area_id,
       COALESCE(b.subdivision_id, t.subdivision_id) AS subdivision_id,
       CASE WHEN b.period IS NOT NULL THEN b.value ELSE t.value END AS value,
       CASE WHEN b.period IS NOT NULL THEN b.release_date ELSE t.release_date END AS release_date,
       CASE WHEN t.period IS NULL THEN 'inserted'
            WHEN b.period IS NULL THEN 'kept'
            WHEN b.value IS DISTINCT FROM t.value OR b.release_date IS DISTINCT FROM t.release_date
                THEN 'updated'
            ELSE 'unchanged' END AS status
FROM eff_t t FULL JOIN eff_b b ON b.period = t.period AND b.area_id = t.area_id
    AND b.subdivision_id = t.subdivision_id
