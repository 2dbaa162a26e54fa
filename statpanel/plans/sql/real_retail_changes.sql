-- Calendar changes of every constant-price retail series.
WITH cells_s AS (SELECT * FROM (SELECT DISTINCT * FROM sheet_cells) AS sheet_cells WHERE starts_with(doc_id, 'super-') AND sheet = 0),
srows AS (SELECT doc_id, sheet, row, count(*) AS n, min(col) AS min_col,
                 max(CASE WHEN col = 0 THEN text END) AS printed FROM cells_s GROUP BY ALL),
gapc AS (
    SELECT doc_id, sheet, 2 AS r FROM (SELECT DISTINCT doc_id, sheet FROM srows) d
    WHERE NOT EXISTS (SELECT 1 FROM srows x WHERE x.doc_id = d.doc_id AND x.sheet = d.sheet AND x.row = 2)
    UNION ALL
    SELECT a.doc_id, a.sheet, a.row + 1 FROM srows a WHERE a.row >= 2 AND NOT EXISTS (
        SELECT 1 FROM srows x WHERE x.doc_id = a.doc_id AND x.sheet = a.sheet AND x.row = a.row + 1)
), gap AS (SELECT doc_id, sheet, min(r) AS first_gap FROM gapc GROUP BY ALL),
body AS (SELECT s.*, (s.n = 1 AND s.min_col = 0) AS is_label FROM srows s JOIN gap USING (doc_id, sheet)
         WHERE s.row >= 2 AND s.row < gap.first_gap),
tagged AS (SELECT b.*, max(CASE WHEN is_label THEN row END) OVER w AS label_row FROM body b
           WINDOW w AS (PARTITION BY doc_id, sheet ORDER BY row ROWS UNBOUNDED PRECEDING)),
months AS (
    SELECT t.doc_id, t.sheet, t.row, t.label_row, t.printed, l.printed AS label,
           CAST(DATE '2017-01-01' + to_months(CAST(row_number() OVER (
               PARTITION BY t.doc_id, t.sheet, t.label_row ORDER BY t.row) - 1 AS INTEGER)) AS DATE) AS period
    FROM tagged t JOIN body l ON l.doc_id = t.doc_id AND l.sheet = t.sheet AND l.row = t.label_row
    WHERE NOT t.is_label AND t.label_row IS NOT NULL
),
overrides(label_key, province_id, region_id) AS (VALUES ('total del país', 1, 1),
    ('partidos del conurbano', 6, 2), ('llanura grande', 6, 3)),
labels AS (SELECT * FROM overrides UNION ALL
           SELECT DISTINCT lower(trim(province_name)), province_id, region_id FROM (SELECT DISTINCT * FROM geo) AS geo
           WHERE lower(trim(province_name)) NOT IN (SELECT label_key FROM overrides)),
measures(col, measure) AS (VALUES (1, 'total'), (2, 'drinks'), (3, 'groceries'), (4, 'bakery'),
    (5, 'dairy'), (6, 'meat'), (7, 'produce'), (8, 'prepared_food'), (9, 'cleaning'), (10, 'clothing'),
    (11, 'electronics'), (12, 'other')),
panel AS (
    SELECT m.doc_id, CAST(lb.province_id AS INTEGER) AS province_id, CAST(lb.region_id AS INTEGER) AS region_id,
           m.period, ms.measure,
           CASE WHEN trim(c.text) = '-' THEN 0.0 WHEN trim(c.text) = 's' THEN NULL
                ELSE CASE WHEN regexp_full_match(trim(c.text), '(\$\s*)?-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?') THEN CAST(replace(replace(regexp_replace(trim(c.text), '^\$\s*', ''), '.', ''), ',', '.') AS DOUBLE) END END AS value
    FROM months m JOIN labels lb ON lb.label_key = lower(trim(m.label))
    CROSS JOIN measures ms
    LEFT JOIN cells_s c ON c.doc_id = m.doc_id AND c.sheet = m.sheet AND c.row = m.row AND c.col = ms.col
), ranked_c AS (
    SELECT v.*, row_number() OVER (
        PARTITION BY period, area_id, subdivision_id
        ORDER BY release_date DESC, loaded_at DESC, value DESC NULLS LAST, region_id DESC) AS rn
    FROM cpi_values v
), eff AS (SELECT e.* FROM ranked_c e JOIN cpi_hierarchy h USING (subdivision_id) WHERE e.rn = 1), basket(measure, subdivision_id, fixed_area) AS (VALUES
    ('total', 1, NULL), ('other', 1, NULL), ('drinks', 13, NULL), ('drinks', 15, NULL),
    ('groceries', 4, NULL), ('groceries', 7, NULL), ('groceries', 10, NULL), ('bakery', 4, NULL),
    ('dairy', 6, NULL), ('meat', 5, NULL), ('produce', 9, NULL), ('prepared_food', 43, NULL),
    ('cleaning', 26, NULL), ('cleaning', 45, NULL), ('clothing', 17, NULL), ('electronics', 38, 2)),
pr AS (SELECT p.*, b.subdivision_id, COALESCE(b.fixed_area, p.region_id) AS src
       FROM panel p JOIN basket b USING (measure) WHERE p.province_id <> 1),
d AS (SELECT pr.doc_id, pr.province_id, pr.region_id, pr.period, pr.measure, pr.value,
             CASE WHEN count(e.value) = count(*) THEN avg(e.value) END AS deflator
      FROM pr LEFT JOIN eff e ON e.area_id = pr.src AND e.subdivision_id = pr.subdivision_id
          AND e.period = pr.period
      GROUP BY pr.doc_id, pr.province_id, pr.region_id, pr.period, pr.measure, pr.value),
rs AS (
    SELECT doc_id, province_id, region_id, period, measure, value, deflator,
       CASE WHEN deflator <> 0 THEN value / (deflator / 100) END AS real_value
FROM d
)
SELECT c.doc_id, c.province_id, c.region_id, c.period, c.measure, c.real_value,
       CASE WHEN m.real_value <> 0 THEN 100 * (c.real_value / m.real_value - 1) END AS mom_pct,
       CASE WHEN y.real_value <> 0 THEN 100 * (c.real_value / y.real_value - 1) END AS yoy_pct,
       CASE WHEN d.real_value <> 0 THEN 100 * (c.real_value / d.real_value - 1) END AS ytd_pct
FROM rs c
LEFT JOIN rs m ON m.doc_id = c.doc_id AND m.province_id = c.province_id AND m.region_id = c.region_id
    AND m.measure = c.measure AND m.period = CAST(c.period - INTERVAL 1 MONTH AS DATE)
LEFT JOIN rs y ON y.doc_id = c.doc_id AND y.province_id = c.province_id AND y.region_id = c.region_id
    AND y.measure = c.measure AND y.period = CAST(c.period - INTERVAL 12 MONTH AS DATE)
LEFT JOIN rs d ON d.doc_id = c.doc_id AND d.province_id = c.province_id AND d.region_id = c.region_id
    AND d.measure = c.measure AND d.period = make_date(year(c.period) - 1, 12, 1)
