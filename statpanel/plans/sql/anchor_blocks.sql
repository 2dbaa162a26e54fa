-- The 34-row block under each regional anchor of the price workbooks.
WITH anchors(label, region_id) AS (VALUES ('Región GBA', 2), ('Región Pampeana', 3), ('Región Noreste', 4),
    ('Región Noroeste', 5), ('Región Cuyo', 6), ('Región Patagonia', 7)),
hits AS (SELECT c.doc_id, c.sheet, a.region_id, c.row, c.col,
                row_number() OVER (PARTITION BY c.doc_id, c.sheet, a.region_id ORDER BY c.row, c.col) AS rn
         FROM (SELECT DISTINCT * FROM sheet_cells) AS c JOIN anchors a ON trim(c.text) = a.label
         WHERE starts_with(c.doc_id, 'precios-')),
pos AS (SELECT doc_id, sheet, region_id, row AS arow FROM hits WHERE rn = 1)
SELECT c.doc_id, c.sheet, CAST(p.region_id AS INTEGER) AS region_id, c.row, c.col, c.row - p.arow AS block_row, c.text
FROM (SELECT DISTINCT * FROM sheet_cells) AS c JOIN pos p ON p.doc_id = c.doc_id AND p.sheet = c.sheet
WHERE c.row BETWEEN p.arow + 1 AND p.arow + 34
