-- The latest national wage appended as the next stored month when it moved.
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
), natwage AS (
    SELECT period, sum(jobs * mean_wage) / sum(jobs) AS wage
    FROM lake WHERE jobs > 0 AND mean_wage IS NOT NULL GROUP BY period
), lastp AS (SELECT max(period) AS p FROM natwage),
target AS (SELECT * FROM natwage WHERE period <= CAST((SELECT p FROM lastp) - INTERVAL 1 MONTH AS DATE)),
tl AS (SELECT period, wage FROM target ORDER BY period DESC LIMIT 1),
obs AS (SELECT wage FROM natwage WHERE period = (SELECT p FROM lastp))
SELECT CAST(tl.period + INTERVAL 1 MONTH AS DATE) AS period, obs.wage AS wage
FROM tl, obs WHERE abs(obs.wage - tl.wage) >= 1.99
