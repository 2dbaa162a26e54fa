-- Indicator board rows to monthly fractions cut to three decimals.
WITH b AS (SELECT * FROM (SELECT DISTINCT * FROM survey_rows) AS survey_rows WHERE starts_with(doc_id, 'tablero-')),
hdr AS (SELECT doc_id, CAST(generate_subscripts(cells, 1) AS INTEGER) AS pos, unnest(cells) AS label
        FROM b WHERE row_no = 0),
m AS (SELECT doc_id, pos, CASE
    WHEN regexp_full_match(lower(regexp_replace(trim(label), '\*$', '')), '(ene|feb|mar|abr|may|jun|jul|ago|sep|sept|oct|nov|dic)-([0-9]{2}|[0-9]{4})')
    THEN make_date(
        CASE WHEN length(split_part(lower(regexp_replace(trim(label), '\*$', '')), '-', 2)) = 2 THEN 2000 + CAST(split_part(lower(regexp_replace(trim(label), '\*$', '')), '-', 2) AS INTEGER)
             ELSE CAST(split_part(lower(regexp_replace(trim(label), '\*$', '')), '-', 2) AS INTEGER) END,
        list_position(['ene','feb','mar','abr','may','jun','jul','ago','sep','oct','nov','dic'],
                      CASE WHEN split_part(lower(regexp_replace(trim(label), '\*$', '')), '-', 1) = 'sept' THEN 'sep' ELSE split_part(lower(regexp_replace(trim(label), '\*$', '')), '-', 1) END), 1)
    WHEN regexp_full_match(lower(regexp_replace(trim(label), '\*$', '')), '(enero|febrero|marzo|abril|mayo|junio|julio|agosto|septiembre|octubre|noviembre|diciembre) [0-9]{4}')
    THEN make_date(CAST(split_part(lower(regexp_replace(trim(label), '\*$', '')), ' ', 2) AS INTEGER),
        list_position(['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre',
                       'octubre','noviembre','diciembre'], split_part(lower(regexp_replace(trim(label), '\*$', '')), ' ', 1)), 1)
END AS period FROM hdr WHERE pos >= 2),
ind AS (SELECT doc_id, row_no, cells[1] AS indicator, cells FROM b WHERE row_no >= 1),
v AS (SELECT ind.doc_id, ind.indicator, m.period, trim(ind.cells[m.pos]) AS t FROM ind JOIN m USING (doc_id))
SELECT doc_id, indicator, period,
       CASE WHEN regexp_full_match(t, '-?[0-9]+(,[0-9]+)?%')
            THEN CAST(trunc(CAST(round(CAST(replace(replace(t, '%', ''), ',', '.') AS DOUBLE) / 100, 9) AS DECIMAL(38, 9)) * 1000) / 1000 AS DOUBLE) END AS value
FROM v
