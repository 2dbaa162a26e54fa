-- Changes in percent and levels per province and for the country.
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
), s AS (
    SELECT province_id, period, jobs FROM monthly
    UNION ALL SELECT 1, period, sum(jobs) FROM monthly GROUP BY period
)
SELECT c.province_id, c.period, c.jobs,
       CASE WHEN m.jobs <> 0 THEN 100 * (c.jobs / m.jobs - 1) END AS mom_pct, CASE WHEN y.jobs <> 0 THEN 100 * (c.jobs / y.jobs - 1) END AS yoy_pct,
       CASE WHEN d.jobs <> 0 THEN 100 * (c.jobs / d.jobs - 1) END AS ytd_pct,
       c.jobs - m.jobs AS mom_diff, c.jobs - y.jobs AS yoy_diff, c.jobs - d.jobs AS ytd_diff
FROM s c
    LEFT JOIN s m ON m.province_id = c.province_id AND m.period = CAST(c.period - INTERVAL 1 MONTH AS DATE)
    LEFT JOIN s y ON y.province_id = c.province_id AND y.period = CAST(c.period - INTERVAL 12 MONTH AS DATE)
    LEFT JOIN s d ON d.province_id = c.province_id AND d.period = make_date(year(c.period) - 1, 12, 1)
