-- Rows passing each status gate per survey sheet.
WITH s AS (SELECT doc_id, row_no, cells FROM (SELECT DISTINCT * FROM survey_rows) AS survey_rows WHERE starts_with(doc_id, 'encuesta-') AND row_no >= 2)
SELECT doc_id, count(*) AS rows,
       count(*) FILTER (WHERE upper(trim(cells[5])) = 'FINALIZADO') AS finalised,
       count(*) FILTER (WHERE cells[5] IS NOT NULL AND trim(cells[5]) <> '') AS non_blank,
       count(*) FILTER (WHERE len(cells) >= 8) AS complete
FROM s GROUP BY doc_id
