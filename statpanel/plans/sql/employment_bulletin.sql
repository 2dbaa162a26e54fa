-- Regional bulletin for the latest month with a regional total.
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
), members(p) AS (VALUES (18), (22), (34), (54)),
periods AS (SELECT DISTINCT period FROM monthly WHERE province_id IN (SELECT p FROM members)),
mem AS (SELECT CAST(mb.p AS VARCHAR) AS unit, pr.period, m.jobs
        FROM members mb, periods pr
        LEFT JOIN monthly m ON m.province_id = mb.p AND m.period = pr.period),
tot AS (SELECT 'total' AS unit, period, CASE WHEN count(jobs) = 4 THEN sum(jobs) END AS jobs
        FROM mem GROUP BY period),
s AS (SELECT * FROM mem UNION ALL SELECT * FROM tot), bm AS (SELECT max(period) AS p FROM s WHERE unit = 'total' AND jobs IS NOT NULL),
pk AS (SELECT unit, jobs AS peak_jobs, period AS peak_period,
              row_number() OVER (PARTITION BY unit ORDER BY jobs DESC, period) AS rn
       FROM s WHERE jobs IS NOT NULL)
SELECT c.unit, c.period, CAST(c.jobs AS BIGINT) AS jobs,
       CAST(c.jobs - m.jobs AS BIGINT) AS mom_diff, CAST(c.jobs - y.jobs AS BIGINT) AS yoy_diff,
       CAST(c.jobs - d.jobs AS BIGINT) AS ytd_diff,
       100.0 * c.jobs / t.jobs AS share_pct, CAST(p.peak_jobs AS BIGINT) AS peak_jobs, p.peak_period
FROM s c JOIN bm ON c.period = bm.p
    JOIN s t ON t.unit = 'total' AND t.period = c.period
    LEFT JOIN pk p ON p.unit = c.unit AND p.rn = 1
    LEFT JOIN s m ON m.unit = c.unit AND m.period = CAST(c.period - INTERVAL 1 MONTH AS DATE)
    LEFT JOIN s y ON y.unit = c.unit AND y.period = CAST(c.period - INTERVAL 12 MONTH AS DATE)
    LEFT JOIN s d ON d.unit = c.unit AND d.period = make_date(year(c.period) - 1, 12, 1)
