-- What every publication day does to each area's price panel, from the panel as it stood that day and the day before.
WITH raw AS (FROM cpi_values WHERE subdivision_id IN (SELECT subdivision_id FROM cpi_hierarchy)
), days AS (SELECT release_date AS day, lag(release_date) OVER (ORDER BY release_date) AS eve FROM (SELECT DISTINCT release_date FROM raw)
), panels AS (
    SELECT d.day, r.area_id, r.period, r.subdivision_id, r.value FROM days d JOIN raw r ON r.release_date <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, r.area_id, r.period, r.subdivision_id
                               ORDER BY r.release_date DESC, r.loaded_at DESC, r.value DESC NULLS LAST) = 1
), latest AS (
    SELECT day, area_id, max(period) AS period FROM panels GROUP BY ALL
), missing AS (
    SELECT l.day, l.area_id, p.value IS NULL AS missing FROM latest l LEFT JOIN panels p
    ON p.day = l.day AND p.area_id = l.area_id AND p.period = l.period AND p.subdivision_id = 1
), counted AS (
    SELECT n.area_id, n.day, d.eve, count(*) AS rows_stored, count(*) FILTER (b.day IS NULL) AS rows_added,
           count(*) FILTER (b.day IS NOT NULL AND coalesce(b.value, 0) <> coalesce(n.value, 0)) AS rows_changed
    FROM panels n JOIN days d ON d.day = n.day LEFT JOIN panels b
    ON b.day = d.eve AND b.area_id = n.area_id AND b.period = n.period AND b.subdivision_id = n.subdivision_id GROUP BY ALL
)
SELECT c.area_id, c.day AS release_date, rows_stored, rows_added, rows_changed, coalesce(m.missing, false) AS latest_missing,
       rows_added > 0 OR rows_changed > 0 OR coalesce(m.missing, false) AS reload
FROM counted c LEFT JOIN missing m ON m.day = c.eve AND m.area_id = c.area_id
