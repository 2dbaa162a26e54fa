-- Rows 0-48 as block 0, then blocks of 48; incomplete tail dropped.
WITH m AS (SELECT doc_id, sheet, max(row) AS mx FROM (SELECT DISTINCT * FROM sheet_cells) AS sheet_cells GROUP BY ALL),
b AS (SELECT c.*, CASE WHEN c.row < 49 THEN 0 ELSE 1 + (c.row - 49) // 48 END AS block, m.mx
      FROM (SELECT DISTINCT * FROM sheet_cells) AS c JOIN m USING (doc_id, sheet))
SELECT doc_id, sheet, row, col, CAST(block AS INTEGER) AS block,
       CAST(row - CASE WHEN block = 0 THEN 0 ELSE 49 + 48 * (block - 1) END AS INTEGER) AS row_in_block, text
FROM b WHERE (CASE WHEN block = 0 THEN 48 ELSE 48 + 48 * block END) <= mx
