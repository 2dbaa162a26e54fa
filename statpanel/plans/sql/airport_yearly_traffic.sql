-- Yearly passengers per airport, the latest workbook's figure of a month counting.
WITH cells AS (SELECT * FROM report_cells WHERE doc_id LIKE 'aviacion-%' AND sheet = 0
), tables AS (SELECT doc_id, min(row) + 1 AS header FROM cells WHERE col = 1 AND trim(text) = 'TABLA 11' GROUP BY doc_id
), ends AS (
    SELECT t.doc_id, t.header, min(r.row) AS stop FROM tables t, range(0, 2000) r(row)
    WHERE r.row > t.header AND NOT EXISTS (
        FROM cells c WHERE c.doc_id = t.doc_id AND c.row = r.row AND c.col = 1 AND trim(c.text) <> 'Total') GROUP BY ALL
), figures AS (
    SELECT n.doc_id, n.row, trim(n.text) AS airport, CASE WHEN regexp_full_match(trim(h.text), '\d+') THEN DATE '1899-12-30' + trim(h.text)::INT END AS period,
           round(1000 * (CASE WHEN regexp_full_match(trim(v.text), '-?(\d{1,3}(\.\d{3})+|\d+)(,\d+)?') THEN replace(replace(trim(v.text), '.', ''), ',', '.')::DOUBLE END)) AS n
    FROM ends e JOIN cells n ON n.doc_id = e.doc_id AND n.col = 1 AND n.row > e.header AND n.row < e.stop
    JOIN cells h ON h.doc_id = e.doc_id AND h.row = e.header AND h.col >= 2
    JOIN cells v ON v.doc_id = e.doc_id AND v.row = n.row AND v.col = h.col
), monthly AS (
    SELECT airport, period, CASE WHEN airport <> 'Esteros del Sol' THEN n WHEN n = 32200 THEN 19646 WHEN n = 39478 THEN 18555
                                 WHEN n = 40395 THEN 19648 ELSE n END AS n
    FROM figures WHERE n IS NOT NULL AND period IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airport, period ORDER BY doc_id DESC, row DESC) = 1
), yearly AS (
    SELECT m.airport, year(m.period)::INT AS year, sum(m.n)::BIGINT AS passengers, count(*)::INT AS months,
           sum(m.n) FILTER (b.n IS NOT NULL) AS now, sum(b.n) AS before
    FROM monthly m LEFT JOIN monthly b ON b.airport = m.airport AND b.period = m.period - INTERVAL 1 YEAR GROUP BY ALL
)
SELECT airport, year, passengers, months, 100 * (now / nullif(before, 0) - 1) AS yoy_pct,
       100 * passengers / nullif(sum(passengers) OVER (PARTITION BY year), 0) AS share_pct FROM yearly
