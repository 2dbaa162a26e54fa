-- Budget statement records per document.
WITH l AS (SELECT doc_id, CAST(generate_subscripts(string_split(text, chr(10)), 1) AS INTEGER) AS line_no,
                  unnest(string_split(text, chr(10))) AS line FROM budget_texts),
t AS (SELECT *, string_split_regex(trim(line), '\s+') AS tok FROM l),
g AS (SELECT doc_id, line_no, tok[1] AS code,
             CASE WHEN len(tok) >= 2 AND regexp_full_match(tok[len(tok) - 1],
                      '(\$\s*)?-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?')
                  THEN CAST(replace(replace(tok[len(tok) - 1], '.', ''), ',', '.') AS DOUBLE) END AS amount
      FROM t WHERE tok[1] IN ('100', '200', '300', '400')),
last AS (SELECT doc_id, code, amount FROM (
             SELECT *, row_number() OVER (PARTITION BY doc_id, code ORDER BY line_no DESC) AS rn FROM g)
         WHERE rn = 1),
ministerio AS (SELECT doc_id, lower(line) AS line FROM (
                   SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS rn
                   FROM l WHERE contains(line, 'Ministerio')) WHERE rn = 1),
months(name, m) AS (VALUES ('enero', 1), ('febrero', 2), ('marzo', 3), ('abril', 4), ('mayo', 5),
    ('junio', 6), ('julio', 7), ('agosto', 8), ('septiembre', 9), ('octubre', 10), ('noviembre', 11),
    ('diciembre', 12)),
mm AS (SELECT mi.doc_id, months.m FROM ministerio mi JOIN months
       ON months.name = regexp_extract(mi.line,
          '(enero|febrero|marzo|abril|mayo|junio|julio|agosto|septiembre|octubre|noviembre|diciembre)', 1))
SELECT d.doc_id, 2023 AS year, CAST(mm.m AS INTEGER) AS month,
       CAST(TRY_CAST(regexp_extract((SELECT line FROM l WHERE l.doc_id = d.doc_id AND l.line_no = 5),
                                    '([0-9]+)', 1) AS BIGINT) AS INTEGER) AS jurisdiction,
       COALESCE(max(CASE WHEN x.code = '100' THEN x.amount END), 0) AS personnel,
       COALESCE(max(CASE WHEN x.code = '200' THEN x.amount END), 0) AS consumer_goods,
       COALESCE(max(CASE WHEN x.code = '300' THEN x.amount END), 0) AS services,
       COALESCE(max(CASE WHEN x.code = '400' THEN x.amount END), 0) AS capital_goods
FROM budget_texts d LEFT JOIN mm ON mm.doc_id = d.doc_id LEFT JOIN last x ON x.doc_id = d.doc_id
GROUP BY d.doc_id, mm.m
