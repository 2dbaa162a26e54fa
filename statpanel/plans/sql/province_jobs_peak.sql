-- Historic peak of jobs per province and the latest month's gap to it.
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
), ok AS (SELECT * FROM monthly WHERE jobs IS NOT NULL),
pk AS (SELECT province_id, jobs AS peak_jobs, period AS peak_period,
              row_number() OVER (PARTITION BY province_id ORDER BY jobs DESC, period) AS rn FROM ok),
lt AS (SELECT province_id, jobs AS latest_jobs, period AS latest_period,
              row_number() OVER (PARTITION BY province_id ORDER BY period DESC) AS rn FROM ok)
SELECT p.province_id, p.peak_jobs, p.peak_period, l.latest_period, l.latest_jobs,
       CASE WHEN p.peak_jobs <> 0 THEN 100 * (l.latest_jobs / p.peak_jobs - 1) END AS gap_pct
FROM pk p JOIN lt l ON l.province_id = p.province_id AND l.rn = 1 WHERE p.rn = 1
