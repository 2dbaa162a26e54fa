-- Retail sheets cut to rows 2..last-2 and columns 0..12.
WITH m AS (SELECT doc_id, sheet, max(row) AS mx FROM (SELECT DISTINCT * FROM sheet_cells) AS sheet_cells WHERE starts_with(doc_id, 'super-') GROUP BY ALL)
SELECT c.doc_id, c.sheet, c.row, c.col, c.text FROM (SELECT DISTINCT * FROM sheet_cells) AS c JOIN m USING (doc_id, sheet)
WHERE c.row >= 2 AND c.row <= m.mx - 2 AND c.col BETWEEN 0 AND 12
