-- Changes of product prices, missing ones carried forward.
WITH prices AS (
WITH cells_p AS (SELECT * FROM (SELECT DISTINCT * FROM sheet_cells) AS sheet_cells WHERE starts_with(doc_id, 'precios-') AND sheet = 0),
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
SELECT doc_id, region_id, row, product, unit, period, price FROM prices
), known AS (
    SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY doc_id, region_id, row ORDER BY period) AS known_price FROM prices
)
SELECT k.doc_id, k.region_id, k.row, k.product, k.period, k.known_price, k.price IS NULL AND k.known_price IS NOT NULL AS carried,
       100 * (k.known_price / nullif(m.known_price, 0) - 1) AS mom_pct, 100 * (k.known_price / nullif(y.known_price, 0) - 1) AS yoy_pct,
       100 * (k.known_price / nullif(d.known_price, 0) - 1) AS ytd_pct
FROM known k
LEFT JOIN known m ON (m.doc_id, m.region_id, m.row) = (k.doc_id, k.region_id, k.row) AND m.period = k.period - INTERVAL 1 MONTH
LEFT JOIN known y ON (y.doc_id, y.region_id, y.row) = (k.doc_id, k.region_id, k.row) AND y.period = k.period - INTERVAL 1 YEAR
LEFT JOIN known d ON (d.doc_id, d.region_id, d.row) = (k.doc_id, k.region_id, k.row)
    AND d.period = date_trunc('year', k.period) - INTERVAL 1 MONTH
