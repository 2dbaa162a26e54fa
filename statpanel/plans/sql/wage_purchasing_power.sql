-- Baskets and dollars that the mean wage of a province buys.
WITH ranked_a AS (
    SELECT *, row_number() OVER (
        PARTITION BY period, department_id, sector
        ORDER BY source_file DESC, jobs DESC NULLS LAST, mean_wage DESC NULLS LAST, province_id DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN lower(trim(sector_code)) = 's/d' THEN NULL ELSE trim(sector_code) END AS sector FROM dept_jobs)
), lake AS (
    SELECT period, department_id, province_id, sector, CASE WHEN jobs < 0 THEN 0 ELSE jobs END AS jobs,
           CASE WHEN mean_wage < 0 THEN 0 ELSE mean_wage END AS mean_wage
    FROM ranked_a WHERE rn = 1
), wages AS (
    SELECT province_id, period, sum(jobs * mean_wage) / sum(jobs) AS wage
    FROM lake WHERE jobs > 0 AND mean_wage IS NOT NULL GROUP BY ALL
), sheet AS (SELECT * FROM report_cells WHERE doc_id LIKE 'canastas-%' AND sheet = 3 AND row >= 7
), baskets AS (
    SELECT CASE WHEN regexp_full_match(trim(d.text), '\d+') THEN DATE '1899-12-30' + trim(d.text)::INT END AS basket_date, CASE WHEN regexp_full_match(trim(v.text), '-?(\d{1,3}(\.\d{3})+|\d+)(,\d+)?') THEN replace(replace(trim(v.text), '.', ''), ',', '.')::DOUBLE END AS basket
    FROM sheet d JOIN sheet v ON v.doc_id = d.doc_id AND v.row = d.row AND v.col = 6
    WHERE d.col = 0 AND basket_date IS NOT NULL AND basket IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY basket_date ORDER BY d.doc_id DESC, d.row DESC) = 1
), quotes AS (
    SELECT series, day, sell FROM fx_quotes
    QUALIFY row_number() OVER (PARTITION BY series, source, day ORDER BY scraped_at DESC, sell DESC NULLS LAST, buy DESC NULLS LAST) = 1
), rates AS (SELECT series, day, avg(sell) AS rate FROM quotes WHERE sell IS NOT NULL GROUP BY ALL)
SELECT w.province_id, w.period, w.wage, b.basket_date, b.basket, w.wage / nullif(b.basket, 0) AS baskets,
       w.wage / nullif(o.rate, 0) AS official_usd, w.wage / nullif(p.rate, 0) AS parallel_usd
FROM (SELECT *, last_day(period) AS month_end FROM wages) w
LEFT JOIN LATERAL (SELECT * FROM baskets WHERE abs(date_diff('day', basket_date, w.period)) <= 31
                   ORDER BY abs(date_diff('day', basket_date, w.period)), basket_date LIMIT 1) b ON true
ASOF LEFT JOIN (FROM rates WHERE series = 'oficial') o ON w.month_end >= o.day
ASOF LEFT JOIN (FROM rates WHERE series = 'blue') p ON w.month_end >= p.day
