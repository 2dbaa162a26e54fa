-- Provincial retail sales per registered job.
WITH cells_s AS (SELECT * FROM (SELECT DISTINCT * FROM sheet_cells) AS sheet_cells WHERE starts_with(doc_id, 'super-') AND sheet = 0),
srows AS (SELECT doc_id, sheet, row, count(*) AS n, min(col) AS min_col,
                 max(CASE WHEN col = 0 THEN text END) AS printed FROM cells_s GROUP BY ALL),
gapc AS (
    SELECT doc_id, sheet, 2 AS r FROM (SELECT DISTINCT doc_id, sheet FROM srows) d
    WHERE NOT EXISTS (SELECT 1 FROM srows x WHERE x.doc_id = d.doc_id AND x.sheet = d.sheet AND x.row = 2)
    UNION ALL
    SELECT a.doc_id, a.sheet, a.row + 1 FROM srows a WHERE a.row >= 2 AND NOT EXISTS (
        SELECT 1 FROM srows x WHERE x.doc_id = a.doc_id AND x.sheet = a.sheet AND x.row = a.row + 1)
), gap AS (SELECT doc_id, sheet, min(r) AS first_gap FROM gapc GROUP BY ALL),
body AS (SELECT s.*, (s.n = 1 AND s.min_col = 0) AS is_label FROM srows s JOIN gap USING (doc_id, sheet)
         WHERE s.row >= 2 AND s.row < gap.first_gap),
tagged AS (SELECT b.*, max(CASE WHEN is_label THEN row END) OVER w AS label_row FROM body b
           WINDOW w AS (PARTITION BY doc_id, sheet ORDER BY row ROWS UNBOUNDED PRECEDING)),
months AS (
    SELECT t.doc_id, t.sheet, t.row, t.label_row, t.printed, l.printed AS label,
           CAST(DATE '2017-01-01' + to_months(CAST(row_number() OVER (
               PARTITION BY t.doc_id, t.sheet, t.label_row ORDER BY t.row) - 1 AS INTEGER)) AS DATE) AS period
    FROM tagged t JOIN body l ON l.doc_id = t.doc_id AND l.sheet = t.sheet AND l.row = t.label_row
    WHERE NOT t.is_label AND t.label_row IS NOT NULL
),
overrides(label_key, province_id, region_id) AS (VALUES ('total del país', 1, 1),
    ('partidos del conurbano', 6, 2), ('llanura grande', 6, 3)),
labels AS (SELECT * FROM overrides UNION ALL
           SELECT DISTINCT lower(trim(province_name)), province_id, region_id FROM (SELECT DISTINCT * FROM geo) AS geo
           WHERE lower(trim(province_name)) NOT IN (SELECT label_key FROM overrides)),
measures(col, measure) AS (VALUES (1, 'total'), (2, 'drinks'), (3, 'groceries'), (4, 'bakery'),
    (5, 'dairy'), (6, 'meat'), (7, 'produce'), (8, 'prepared_food'), (9, 'cleaning'), (10, 'clothing'),
    (11, 'electronics'), (12, 'other')),
panel AS (
    SELECT m.doc_id, CAST(lb.province_id AS INTEGER) AS province_id, CAST(lb.region_id AS INTEGER) AS region_id,
           m.period, ms.measure,
           CASE WHEN trim(c.text) = '-' THEN 0.0 WHEN trim(c.text) = 's' THEN NULL
                ELSE CASE WHEN regexp_full_match(trim(c.text), '(\$\s*)?-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?') THEN CAST(replace(replace(regexp_replace(trim(c.text), '^\$\s*', ''), '.', ''), ',', '.') AS DOUBLE) END END AS value
    FROM months m JOIN labels lb ON lb.label_key = lower(trim(m.label))
    CROSS JOIN measures ms
    LEFT JOIN cells_s c ON c.doc_id = m.doc_id AND c.sheet = m.sheet AND c.row = m.row AND c.col = ms.col
), cleaned AS (
    SELECT *, CASE WHEN lower(trim(sector_code)) = 's/d' THEN NULL ELSE trim(sector_code) END AS sector
    FROM dept_jobs
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period, department_id, sector
        ORDER BY source_file DESC, jobs DESC NULLS LAST, mean_wage DESC NULLS LAST, province_id DESC NULLS LAST) AS rn
    FROM cleaned
), lake AS (SELECT period, province_id, CASE WHEN jobs < 0 THEN 0 ELSE jobs END AS jobs FROM ranked WHERE rn = 1),
monthly AS (SELECT province_id, period, sum(jobs) AS jobs FROM lake GROUP BY ALL)
SELECT p.doc_id, p.province_id, p.region_id, p.period, m.jobs, p.value AS sales,
       CASE WHEN m.jobs <> 0 THEN p.value * 1000 / m.jobs END AS sales_per_job
FROM panel p JOIN monthly m ON m.province_id = p.province_id AND m.period = p.period
WHERE p.measure = 'total'
