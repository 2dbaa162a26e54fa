-- Points each sector adds to the yearly growth of a province's jobs; province 1 is the country.
WITH ranked_a AS (
    SELECT *, row_number() OVER (
        PARTITION BY period, department_id, sector
        ORDER BY source_file DESC, jobs DESC NULLS LAST, mean_wage DESC NULLS LAST, province_id DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN lower(trim(sector_code)) = 's/d' THEN NULL ELSE trim(sector_code) END AS sector FROM dept_jobs)
), lake AS (
    SELECT period, department_id, province_id, sector, CASE WHEN jobs < 0 THEN 0 ELSE jobs END AS jobs,
           CASE WHEN mean_wage < 0 THEN 0 ELSE mean_wage END AS mean_wage
    FROM ranked_a WHERE rn = 1
), cells AS (
    SELECT province_id, period, coalesce(sector, '?') AS sector, sum(coalesce(jobs, 0)) AS jobs
    FROM (SELECT province_id, period, sector, jobs FROM lake UNION ALL SELECT 1, period, sector, jobs FROM lake) GROUP BY ALL
), months AS (SELECT province_id, period, sum(jobs) AS jobs FROM cells GROUP BY ALL
), pairs AS (
    SELECT m.province_id, m.period, b.jobs AS base FROM months m
    JOIN months b ON b.province_id = m.province_id AND b.period = m.period - INTERVAL 1 YEAR
), sectors AS (
    SELECT DISTINCT p.province_id, p.period, p.base, c.sector FROM pairs p
    JOIN cells c ON c.province_id = p.province_id AND c.period IN (p.period, p.period - INTERVAL 1 YEAR)
)
SELECT s.province_id, s.period, nullif(s.sector, '?') AS sector_code, coalesce(n.jobs, 0)::BIGINT AS jobs,
       coalesce(b.jobs, 0)::BIGINT AS previous_jobs,
       100.0 * (coalesce(n.jobs, 0) - coalesce(b.jobs, 0)) / nullif(s.base, 0) AS contribution_pp
FROM sectors s
LEFT JOIN cells n ON n.province_id = s.province_id AND n.sector = s.sector AND n.period = s.period
LEFT JOIN cells b ON b.province_id = s.province_id AND b.sector = s.sector AND b.period = s.period - INTERVAL 1 YEAR
