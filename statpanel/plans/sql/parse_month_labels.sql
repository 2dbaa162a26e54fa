-- Printed Spanish month labels read as month dates.
SELECT doc_id, row, text, CASE
    WHEN regexp_full_match(lower(regexp_replace(trim(text), '\*$', '')), '(ene|feb|mar|abr|may|jun|jul|ago|sep|sept|oct|nov|dic)-([0-9]{2}|[0-9]{4})')
    THEN make_date(
        CASE WHEN length(split_part(lower(regexp_replace(trim(text), '\*$', '')), '-', 2)) = 2 THEN 2000 + CAST(split_part(lower(regexp_replace(trim(text), '\*$', '')), '-', 2) AS INTEGER)
             ELSE CAST(split_part(lower(regexp_replace(trim(text), '\*$', '')), '-', 2) AS INTEGER) END,
        list_position(['ene','feb','mar','abr','may','jun','jul','ago','sep','oct','nov','dic'],
                      CASE WHEN split_part(lower(regexp_replace(trim(text), '\*$', '')), '-', 1) = 'sept' THEN 'sep' ELSE split_part(lower(regexp_replace(trim(text), '\*$', '')), '-', 1) END), 1)
    WHEN regexp_full_match(lower(regexp_replace(trim(text), '\*$', '')), '(enero|febrero|marzo|abril|mayo|junio|julio|agosto|septiembre|octubre|noviembre|diciembre) [0-9]{4}')
    THEN make_date(CAST(split_part(lower(regexp_replace(trim(text), '\*$', '')), ' ', 2) AS INTEGER),
        list_position(['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre',
                       'octubre','noviembre','diciembre'], split_part(lower(regexp_replace(trim(text), '\*$', '')), ' ', 1)), 1)
END AS period
FROM (SELECT DISTINCT * FROM sheet_cells) AS sheet_cells WHERE starts_with(doc_id, 'super-') AND col = 0 AND row >= 2
