-- Serial day numbers in the price workbooks' anchor rows read as dates.
WITH ar AS (SELECT DISTINCT doc_id, sheet, row FROM (SELECT DISTINCT * FROM sheet_cells) AS sheet_cells
            WHERE starts_with(doc_id, 'precios-') AND col = 0 AND starts_with(trim(text), 'Región '))
SELECT c.doc_id, c.row, c.col, c.text,
       CASE WHEN regexp_full_match(trim(c.text), '[0-9]+') AND TRY_CAST(trim(c.text) AS INTEGER) IS NOT NULL
            THEN CAST(DATE '1899-12-30' + CAST(trim(c.text) AS INTEGER) AS DATE) END AS day
FROM (SELECT DISTINCT * FROM sheet_cells) AS c JOIN ar USING (doc_id, sheet, row) WHERE c.col >= 2
