-- Year-level reload: a year comes from the batch when its row count changed.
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
tc AS (SELECT year(period) AS y, count(*) AS n FROM t GROUP BY ALL),
bc AS (SELECT year(period) AS y, count(*) AS n FROM b GROUP BY ALL),
take AS (SELECT bc.y FROM bc LEFT JOIN tc USING (y) WHERE tc.n IS NULL OR tc.n <> bc.n)
SELECT period, department_id, sector_code, jobs, mean_wage, TRUE AS from_batch
FROM b WHERE year(period) IN (SELECT y FROM take)
UNION ALL
SELECT period, department_id, sector_code, jobs, mean_wage, FALSE
FROM t WHERE year(period) NOT IN (SELECT y FROM take)
