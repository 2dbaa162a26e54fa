-- Jobs-weighted wage per province and month, nominal and at constant prices.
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
), ranked_c AS (
    SELECT v.*, row_number() OVER (
        PARTITION BY period, area_id, subdivision_id
        ORDER BY release_date DESC, loaded_at DESC, value DESC NULLS LAST, region_id DESC) AS rn
    FROM cpi_values v
), cpi AS (
    SELECT period, value FROM ranked_c r
    WHERE rn = 1 AND area_id = 1 AND subdivision_id = 1
      AND EXISTS (SELECT 1 FROM cpi_hierarchy h WHERE h.subdivision_id = r.subdivision_id)
), pw AS (
    SELECT province_id, period, sum(jobs * mean_wage) / sum(jobs) AS nominal_wage
    FROM lake WHERE jobs > 0 AND mean_wage IS NOT NULL GROUP BY ALL)
SELECT pw.province_id, pw.period, pw.nominal_wage, c.value AS cpi,
       CASE WHEN c.value <> 0 THEN pw.nominal_wage / (c.value / 100) END AS real_wage
FROM pw LEFT JOIN cpi c ON c.period = pw.period
