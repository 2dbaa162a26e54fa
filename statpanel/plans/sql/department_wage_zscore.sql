-- Department wage standardised within province and month.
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
), dw AS (
    SELECT department_id, period, sum(jobs * mean_wage) / sum(jobs) AS wage, min(province_id) AS province_id
    FROM lake WHERE jobs > 0 AND mean_wage IS NOT NULL GROUP BY department_id, period),
st AS (SELECT province_id, period, avg(wage) AS mu, stddev_samp(wage) AS sd, count(wage) AS n
       FROM dw GROUP BY ALL)
SELECT dw.department_id, dw.period, dw.province_id, dw.wage,
       CASE WHEN st.n >= 2 AND st.sd <> 0 THEN (dw.wage - st.mu) / st.sd END AS zscore
FROM dw JOIN st USING (province_id, period)
