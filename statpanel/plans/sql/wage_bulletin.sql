-- Latest national mean wage and its three changes.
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
), c AS (SELECT * FROM natwage WHERE period = (SELECT max(period) FROM natwage))
SELECT c.period,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre',
        'Noviembre','Diciembre'][month(c.period)] || ' del ' || year(c.period) AS month_label,
       c.wage, CASE WHEN m.wage <> 0 THEN 100 * (c.wage / m.wage - 1) END AS mom_pct, CASE WHEN y.wage <> 0 THEN 100 * (c.wage / y.wage - 1) END AS yoy_pct,
       CASE WHEN d.wage <> 0 THEN 100 * (c.wage / d.wage - 1) END AS ytd_pct
FROM c
    LEFT JOIN natwage m ON m.period = CAST(c.period - INTERVAL 1 MONTH AS DATE)
    LEFT JOIN natwage y ON y.period = CAST(c.period - INTERVAL 12 MONTH AS DATE)
    LEFT JOIN natwage d ON d.period = make_date(year(c.period) - 1, 12, 1)
