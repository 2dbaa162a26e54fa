-- Monthly values since 2018-12 per series, gaps as nulls, in date order.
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
), last AS (SELECT area_id, subdivision_id, max(period) AS last_period FROM eff
               GROUP BY ALL HAVING max(period) >= DATE '2018-12-01'),
spine AS (SELECT l.area_id, l.subdivision_id, l.last_period, CAST(m AS DATE) AS period
          FROM last l, unnest(generate_series(DATE '2018-12-01', l.last_period, INTERVAL 1 MONTH)) t(m))
SELECT s.area_id, s.subdivision_id, DATE '2018-12-01' AS first_period, s.last_period,
       list(e.value ORDER BY s.period) AS "values"
FROM spine s LEFT JOIN eff e ON e.area_id = s.area_id AND e.subdivision_id = s.subdivision_id
    AND e.period = s.period
GROUP BY s.area_id, s.subdivision_id, s.last_period
