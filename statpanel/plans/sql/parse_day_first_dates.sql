-- Survey load dates, day first or ISO.
WITH s AS (SELECT doc_id, row_no, cells FROM (SELECT DISTINCT * FROM survey_rows) AS survey_rows WHERE starts_with(doc_id, 'encuesta-') AND row_no >= 2)
SELECT doc_id, row_no, cells[4] AS text,
       CASE WHEN regexp_full_match(trim(cells[4]), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(cells[4]), '%d/%m/%Y') AS DATE)
            WHEN regexp_full_match(trim(cells[4]), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(trim(cells[4]), '%Y-%m-%d') AS DATE) END AS day
FROM s WHERE len(cells) >= 4
