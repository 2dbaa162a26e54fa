-- Every survey cell read as a local-style percent.
WITH c AS (SELECT doc_id, row_no, CAST(generate_subscripts(cells, 1) AS INTEGER) AS pos,
                  unnest(cells) AS text FROM survey_rows)
SELECT doc_id, row_no, pos,
       CASE WHEN regexp_full_match(trim(text), '-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?\s*%')
            THEN CAST(replace(replace(regexp_replace(trim(text), '\s*%$', ''), '.', ''), ',', '.')
                      AS DOUBLE) / 100 END AS fraction
FROM c
