-- Share of each sector in its province's jobs per month.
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
), g AS (SELECT province_id, period, sector_code, sum(jobs) AS jobs FROM lake GROUP BY ALL),
t AS (SELECT province_id, period, sum(jobs) AS total FROM g GROUP BY ALL)
SELECT g.province_id, g.period, g.sector_code, g.jobs,
       CASE WHEN t.total <> 0 THEN 100.0 * g.jobs / t.total END AS share_pct
FROM g JOIN t USING (province_id, period)
