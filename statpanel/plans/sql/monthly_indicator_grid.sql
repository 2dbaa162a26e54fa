-- Price level, jobs, wage and official exchange rate on one monthly calendar.
WITH rc_c AS (
    SELECT v.*, row_number() OVER (PARTITION BY period, area_id, subdivision_id
        ORDER BY release_date DESC, loaded_at DESC, value DESC NULLS LAST, region_id DESC) AS rn
    FROM cpi_values v
), cpi_p AS (SELECT r.period, r.area_id, r.subdivision_id, r.value FROM rc_c r
             JOIN cpi_hierarchy h USING (subdivision_id) WHERE r.rn = 1), cleaned_j AS (
    SELECT *, CASE WHEN lower(trim(sector_code)) = 's/d' THEN NULL ELSE trim(sector_code) END AS sector
    FROM dept_jobs
), ranked_j AS (
    SELECT *, row_number() OVER (PARTITION BY period, department_id, sector
        ORDER BY source_file DESC, jobs DESC NULLS LAST, mean_wage DESC NULLS LAST,
                 province_id DESC NULLS LAST) AS rn
    FROM cleaned_j
), lake AS (
    SELECT period, department_id, province_id, sector AS sector_code,
           CASE WHEN jobs < 0 THEN 0 ELSE jobs END AS jobs,
           CASE WHEN mean_wage < 0 THEN 0 ELSE mean_wage END AS mean_wage
    FROM ranked_j WHERE rn = 1
),
rq_f AS (
    SELECT *, row_number() OVER (PARTITION BY series, source, day
        ORDER BY scraped_at DESC, sell DESC NULLS LAST, buy DESC NULLS LAST) AS rn
    FROM fx_quotes
), q AS (SELECT series, source, day, buy, sell FROM rq_f WHERE rn = 1),
cpi AS (SELECT period, value AS cpi FROM cpi_p WHERE area_id = 1 AND subdivision_id = 1),
jobs AS (SELECT period, sum(jobs) AS jobs FROM lake GROUP BY period),
wage AS (SELECT period, sum(jobs * mean_wage) / sum(jobs) AS wage FROM lake
         WHERE jobs > 0 AND mean_wage IS NOT NULL GROUP BY period),
fx AS (SELECT CAST(date_trunc('month', day) AS DATE) AS period, avg(sell) AS fx FROM q
       WHERE series = 'oficial' GROUP BY ALL),
valued AS (SELECT period FROM cpi WHERE cpi IS NOT NULL UNION ALL SELECT period FROM jobs WHERE jobs IS NOT NULL
           UNION ALL SELECT period FROM wage WHERE wage IS NOT NULL UNION ALL SELECT period FROM fx WHERE fx IS NOT NULL),
spine AS (SELECT CAST(m AS DATE) AS period FROM (SELECT min(period) AS s, max(period) AS e FROM valued) b,
          unnest(generate_series(b.s, b.e, INTERVAL 1 MONTH)) t(m))
SELECT s.period, cpi.cpi, jobs.jobs, wage.wage, fx.fx FROM spine s
LEFT JOIN cpi USING (period) LEFT JOIN jobs USING (period) LEFT JOIN wage USING (period)
LEFT JOIN fx USING (period)
