-- Board percents read by removing commas and percent signs, divided by 1000.
WITH c AS (SELECT doc_id, row_no, CAST(generate_subscripts(cells, 1) AS INTEGER) AS pos,
                  unnest(cells) AS text
           FROM (SELECT DISTINCT * FROM survey_rows) AS survey_rows WHERE starts_with(doc_id, 'tablero-') AND row_no >= 1),
t AS (SELECT *, replace(replace(trim(text), ',', ''), '%', '') AS digits FROM c WHERE pos >= 2)
SELECT doc_id, row_no, pos,
       CASE WHEN regexp_full_match(digits, '-?[0-9]+') THEN CAST(digits AS DOUBLE) / 1000 END AS value
FROM t
