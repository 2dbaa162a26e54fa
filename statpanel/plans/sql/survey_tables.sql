-- Typed table of finalised survey rows.
WITH s AS (SELECT doc_id, row_no, cells FROM (SELECT DISTINCT * FROM survey_rows) AS survey_rows WHERE starts_with(doc_id, 'encuesta-') AND row_no >= 2)
SELECT doc_id, row_no, trim(cells[1]) AS area,
       CASE WHEN regexp_full_match(trim(cells[2]), '[0-9]+') THEN TRY_CAST(trim(cells[2]) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(trim(cells[3]), '[0-9]+') THEN TRY_CAST(trim(cells[3]) AS INTEGER) END AS quarter,
       CASE WHEN regexp_full_match(trim(cells[4]), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(trim(cells[4]), '%d/%m/%Y') AS DATE) END AS load_date,
       CASE WHEN regexp_full_match(trim(cells[6]), '-?[0-9]+(,[0-9]+)?%?') THEN CAST(replace(replace(trim(cells[6]), '%', ''), ',', '.') AS DOUBLE) / 100 END AS activity_rate, CASE WHEN regexp_full_match(trim(cells[7]), '-?[0-9]+(,[0-9]+)?%?') THEN CAST(replace(replace(trim(cells[7]), '%', ''), ',', '.') AS DOUBLE) / 100 END AS employment_rate,
       CASE WHEN regexp_full_match(trim(cells[8]), '-?[0-9]+(,[0-9]+)?%?') THEN CAST(replace(replace(trim(cells[8]), '%', ''), ',', '.') AS DOUBLE) / 100 END AS unemployment_rate
FROM s WHERE upper(trim(cells[5])) = 'FINALIZADO'
