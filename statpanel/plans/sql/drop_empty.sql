-- Cells of columns and rows that carry content.
WITH k AS (SELECT * FROM (SELECT DISTINCT * FROM sheet_cells) AS sheet_cells WHERE trim(text) <> ''),
cols AS (SELECT DISTINCT doc_id, sheet, col FROM k), rws AS (SELECT DISTINCT doc_id, sheet, row FROM k)
SELECT c.doc_id, c.sheet, c.row, c.col, c.text FROM (SELECT DISTINCT * FROM sheet_cells) AS c
WHERE (c.doc_id, c.sheet, c.col) IN (SELECT * FROM cols) AND (c.doc_id, c.sheet, c.row) IN (SELECT * FROM rws)
