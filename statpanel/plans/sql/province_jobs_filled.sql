-- Jobs per province at month end, empty months inside the span as zero.
WITH cleaned_a AS (
    SELECT *, CASE WHEN lower(trim(sector_code)) = 's/d' THEN NULL ELSE trim(sector_code) END AS sector
    FROM dept_jobs
), ranked_a AS (
    SELECT *, row_number() OVER (
        PARTITION BY period, department_id, sector
        ORDER BY source_file DESC, jobs DESC NULLS LAST, mean_wage DESC NULLS LAST,
                 province_id DESC NULLS LAST) AS rn
    FROM cleaned_a
), lake AS (
    SELECT period, department_id, province_id, sector AS sector_code,
           CASE WHEN jobs < 0 THEN 0 ELSE jobs END AS jobs,
           CASE WHEN mean_wage < 0 THEN 0 ELSE mean_wage END AS mean_wage, source_file
    FROM ranked_a WHERE rn = 1
), monthly AS (
    SELECT province_id, period, sum(jobs) AS jobs, count(*) AS lines,
           count(DISTINCT department_id) AS departments
    FROM lake GROUP BY province_id, period
), b AS (SELECT province_id, min(period) AS s, max(period) AS e FROM monthly GROUP BY ALL),
spine AS (SELECT b.province_id, CAST(m AS DATE) AS period
          FROM b, unnest(generate_series(b.s, b.e, INTERVAL 1 MONTH)) t(m))
SELECT s.province_id, last_day(s.period) AS month_end, COALESCE(m.jobs, 0) AS jobs
FROM spine s LEFT JOIN monthly m USING (province_id, period)
