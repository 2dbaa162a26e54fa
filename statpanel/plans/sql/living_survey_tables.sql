WITH status AS (SELECT sheet, position AS at FROM living_columns WHERE kind = 'status'),
kept AS (
    SELECT r.doc_id, r.sheet, r.row_no, r.cells FROM living_rows r JOIN status s USING (sheet)
    WHERE r.row_no > 0 AND upper(trim(r.cells[s.at + 1])) = 'FINALIZADO'
),
cells AS (
    SELECT k.doc_id, k.row_no, c.position, c.name, c.kind, trim(k.cells[c.position + 1]) AS t
    FROM kept k JOIN (SELECT DISTINCT * FROM living_columns WHERE kind <> 'status') c USING (sheet)
)
SELECT doc_id, row_no, position, name, kind,
       CASE WHEN kind = 'text' AND t NOT IN ('', '///') THEN t END AS text_value,
       CASE WHEN kind = 'percent' AND regexp_full_match(t, '-?\d+(,\d+)?%?')
                THEN CAST(replace(replace(t, '%', ''), ',', '.') AS DOUBLE) / 100
            WHEN kind = 'money' AND regexp_full_match(regexp_replace(t, '[$ ,]', '', 'g'), '-?\d+(\.\d+)?')
                THEN CAST(regexp_replace(t, '[$ ,]', '', 'g') AS DOUBLE)
            WHEN kind = 'integer' AND regexp_full_match(t, '\d+') THEN CAST(t AS DOUBLE) END AS number_value,
       CASE WHEN kind = 'date' AND regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}')
                THEN CAST(try_strptime(t, '%d/%m/%Y') AS DATE) END AS date_value
FROM cells
