-- Retail body cells labelled with their column header.
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM sheet_cells) AS sheet_cells WHERE starts_with(doc_id, 'super-')),
h AS (SELECT doc_id, sheet, col, text AS header FROM c WHERE row = 1)
SELECT c.doc_id, c.sheet, c.row, c.col, h.header, c.text FROM c LEFT JOIN h USING (doc_id, sheet, col)
WHERE c.row >= 2
