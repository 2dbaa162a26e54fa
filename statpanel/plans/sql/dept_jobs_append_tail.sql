-- Count-based append: batch rows beyond the stored count of each series.
WITH cleaned_t AS (
    SELECT *, CASE WHEN lower(trim(sector_code)) = 's/d' THEN NULL ELSE trim(sector_code) END AS sector
    FROM dept_jobs WHERE source_file <= 'puestos_depto_sector_202312.csv'
), ranked_t AS (
    SELECT *, row_number() OVER (
        PARTITION BY period, department_id, sector
        ORDER BY source_file DESC, jobs DESC NULLS LAST, mean_wage DESC NULLS LAST,
                 province_id DESC NULLS LAST) AS rn
    FROM cleaned_t
), t AS (
    SELECT period, department_id, province_id, sector AS sector_code,
           CASE WHEN jobs < 0 THEN 0 ELSE jobs END AS jobs,
           CASE WHEN mean_wage < 0 THEN 0 ELSE mean_wage END AS mean_wage, source_file
    FROM ranked_t WHERE rn = 1
), cleaned_b AS (
    SELECT *, CASE WHEN lower(trim(sector_code)) = 's/d' THEN NULL ELSE trim(sector_code) END AS sector
    FROM dept_jobs
), ranked_b AS (
    SELECT *, row_number() OVER (
        PARTITION BY period, department_id, sector
        ORDER BY source_file DESC, jobs DESC NULLS LAST, mean_wage DESC NULLS LAST,
                 province_id DESC NULLS LAST) AS rn
    FROM cleaned_b
), b AS (
    SELECT period, department_id, province_id, sector AS sector_code,
           CASE WHEN jobs < 0 THEN 0 ELSE jobs END AS jobs,
           CASE WHEN mean_wage < 0 THEN 0 ELSE mean_wage END AS mean_wage, source_file
    FROM ranked_b WHERE rn = 1
),
cnt AS (SELECT department_id, sector_code, count(*) AS n FROM t GROUP BY ALL),
rb AS (SELECT b.*, row_number() OVER (PARTITION BY department_id, sector_code ORDER BY period) AS pos FROM b)
SELECT rb.period, rb.department_id, rb.province_id, rb.sector_code, rb.jobs, rb.mean_wage
FROM rb LEFT JOIN cnt ON cnt.department_id = rb.department_id
    AND cnt.sector_code IS NOT DISTINCT FROM rb.sector_code
WHERE rb.pos > COALESCE(cnt.n, 0)
