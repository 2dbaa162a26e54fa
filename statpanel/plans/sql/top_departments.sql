-- The twenty departments with the most jobs in the latest month.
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
), latest AS (SELECT max(period) AS p FROM lake),
d AS (SELECT department_id, period, sum(jobs) AS jobs FROM lake WHERE period = (SELECT p FROM latest)
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY jobs DESC NULLS LAST, department_id) AS ordinal FROM d)
SELECT CAST(ordinal AS INTEGER) AS ordinal, department_id, period, jobs FROM r WHERE ordinal <= 20
