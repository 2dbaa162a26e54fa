-- Survey rows with eight named columns, short rows padded with nulls.
WITH s AS (SELECT doc_id, row_no, cells FROM (SELECT DISTINCT * FROM survey_rows) AS survey_rows WHERE starts_with(doc_id, 'encuesta-') AND row_no >= 2)
SELECT doc_id, row_no, cells[1] AS area, cells[2] AS year, cells[3] AS quarter, cells[4] AS load_date,
       cells[5] AS status, cells[6] AS activity, cells[7] AS employment, cells[8] AS unemployment
FROM s
