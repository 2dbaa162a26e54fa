-- Jobs lake: latest file per key, then largest jobs and wage; -99 becomes 0.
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
)
SELECT period, department_id, province_id, sector_code, jobs, mean_wage, source_file FROM lake
