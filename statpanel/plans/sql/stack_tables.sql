-- Retail panel and product prices stacked by column name.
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
), cells_p AS (SELECT * FROM (SELECT DISTINCT * FROM sheet_cells) AS sheet_cells WHERE starts_with(doc_id, 'precios-') AND sheet = 0),
prow AS (SELECT doc_id, sheet, row, max(CASE WHEN col = 0 THEN trim(text) END) AS label0,
                max(CASE WHEN col = 1 THEN text END) AS unit FROM cells_p GROUP BY ALL),
anchors(label, region_id) AS (VALUES ('Región GBA', 2), ('Región Pampeana', 3), ('Región Noreste', 4),
    ('Región Noroeste', 5), ('Región Cuyo', 6), ('Región Patagonia', 7)),
ar AS (SELECT p.doc_id, p.sheet, p.row, a.region_id FROM prow p JOIN anchors a ON a.label = p.label0),
nxt AS (
    SELECT ar.*, (SELECT min(x.row) FROM ar x WHERE x.doc_id = ar.doc_id AND x.sheet = ar.sheet AND x.row > ar.row) AS next_anchor,
           (SELECT min(g.row + 1) FROM prow g WHERE g.doc_id = ar.doc_id AND g.sheet = ar.sheet AND g.row >= ar.row
              AND NOT EXISTS (SELECT 1 FROM prow h WHERE h.doc_id = g.doc_id AND h.sheet = g.sheet AND h.row = g.row + 1)) AS gap
    FROM ar
),
prod AS (SELECT n.doc_id, n.sheet, n.row AS anchor_row, n.region_id, p.row, trim(p.label0) AS product, p.unit
         FROM nxt n JOIN prow p ON p.doc_id = n.doc_id AND p.sheet = n.sheet AND p.row > n.row
             AND p.row < least(COALESCE(n.next_anchor, 2147483647), n.gap)),
mcols AS (SELECT c.doc_id, c.sheet, c.row AS anchor_row, c.col FROM cells_p c JOIN ar
          ON ar.doc_id = c.doc_id AND ar.sheet = c.sheet AND ar.row = c.row WHERE c.col >= 2),
prices AS (
    SELECT pr.doc_id, CAST(pr.region_id AS INTEGER) AS region_id, pr.row, pr.product, pr.unit,
           CAST(DATE '2017-06-01' + to_months(CAST(m.col - 2 AS INTEGER)) AS DATE) AS period,
           CASE WHEN trim(c.text) = '///' THEN NULL ELSE CASE WHEN regexp_full_match(trim(c.text), '(\$\s*)?-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?') THEN CAST(replace(replace(regexp_replace(trim(c.text), '^\$\s*', ''), '.', ''), ',', '.') AS DOUBLE) END END AS price
    FROM prod pr JOIN mcols m ON m.doc_id = pr.doc_id AND m.sheet = pr.sheet AND m.anchor_row = pr.anchor_row
    LEFT JOIN cells_p c ON c.doc_id = pr.doc_id AND c.sheet = pr.sheet AND c.row = pr.row AND c.col = m.col
)
SELECT doc_id, province_id, region_id, period, measure, value, NULL::INTEGER AS row, NULL::VARCHAR AS product,
       NULL::VARCHAR AS unit, NULL::DOUBLE AS price FROM panel
UNION ALL
SELECT doc_id, NULL, region_id, period, NULL, NULL, row, product, unit, price FROM prices
