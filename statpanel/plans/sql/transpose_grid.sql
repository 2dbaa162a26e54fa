-- Price workbook cells with rows and columns swapped.
SELECT doc_id, sheet, col AS row, row AS col, text FROM (SELECT DISTINCT * FROM sheet_cells) AS sheet_cells WHERE starts_with(doc_id, 'precios-')
