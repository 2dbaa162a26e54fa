-- Keys added per lake table by the run after 2023, and whether all changed.
WITH rc_ct AS (
    SELECT v.*, row_number() OVER (PARTITION BY period, area_id, subdivision_id
        ORDER BY release_date DESC, loaded_at DESC, value DESC NULLS LAST, region_id DESC) AS rn
    FROM cpi_values v WHERE loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
), cpi_t AS (SELECT r.period, r.area_id, r.subdivision_id, r.value FROM rc_ct r
             JOIN cpi_hierarchy h USING (subdivision_id) WHERE r.rn = 1), rc_cb AS (
    SELECT v.*, row_number() OVER (PARTITION BY period, area_id, subdivision_id
        ORDER BY release_date DESC, loaded_at DESC, value DESC NULLS LAST, region_id DESC) AS rn
    FROM cpi_values v
), cpi_b AS (SELECT r.period, r.area_id, r.subdivision_id, r.value FROM rc_cb r
             JOIN cpi_hierarchy h USING (subdivision_id) WHERE r.rn = 1),
cleaned_jt AS (
    SELECT *, CASE WHEN lower(trim(sector_code)) = 's/d' THEN NULL ELSE trim(sector_code) END AS sector
    FROM dept_jobs WHERE source_file <= 'puestos_depto_sector_202312.csv'
), ranked_jt AS (
    SELECT *, row_number() OVER (PARTITION BY period, department_id, sector
        ORDER BY source_file DESC, jobs DESC NULLS LAST, mean_wage DESC NULLS LAST,
                 province_id DESC NULLS LAST) AS rn
    FROM cleaned_jt
), jobs_t AS (
    SELECT period, department_id, province_id, sector AS sector_code,
           CASE WHEN jobs < 0 THEN 0 ELSE jobs END AS jobs,
           CASE WHEN mean_wage < 0 THEN 0 ELSE mean_wage END AS mean_wage
    FROM ranked_jt WHERE rn = 1
), cleaned_jb AS (
    SELECT *, CASE WHEN lower(trim(sector_code)) = 's/d' THEN NULL ELSE trim(sector_code) END AS sector
    FROM dept_jobs
), ranked_jb AS (
    SELECT *, row_number() OVER (PARTITION BY period, department_id, sector
        ORDER BY source_file DESC, jobs DESC NULLS LAST, mean_wage DESC NULLS LAST,
                 province_id DESC NULLS LAST) AS rn
    FROM cleaned_jb
), jobs_b AS (
    SELECT period, department_id, province_id, sector AS sector_code,
           CASE WHEN jobs < 0 THEN 0 ELSE jobs END AS jobs,
           CASE WHEN mean_wage < 0 THEN 0 ELSE mean_wage END AS mean_wage
    FROM ranked_jb WHERE rn = 1
),
rq_ft AS (
    SELECT *, row_number() OVER (PARTITION BY series, source, day
        ORDER BY scraped_at DESC, sell DESC NULLS LAST, buy DESC NULLS LAST) AS rn
    FROM fx_quotes WHERE scraped_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
), fx_t AS (SELECT series, source, day, buy, sell FROM rq_ft WHERE rn = 1), rq_fb AS (
    SELECT *, row_number() OVER (PARTITION BY series, source, day
        ORDER BY scraped_at DESC, sell DESC NULLS LAST, buy DESC NULLS LAST) AS rn
    FROM fx_quotes
), fx_b AS (SELECT series, source, day, buy, sell FROM rq_fb WHERE rn = 1),
counts AS (
    SELECT 'cpi' AS table_name, count(*) AS rows_added FROM cpi_b b WHERE NOT EXISTS (
        SELECT 1 FROM cpi_t t WHERE t.period = b.period AND t.area_id = b.area_id
        AND t.subdivision_id = b.subdivision_id)
    UNION ALL
    SELECT 'dept_jobs', count(*) FROM jobs_b b WHERE NOT EXISTS (
        SELECT 1 FROM jobs_t t WHERE t.period = b.period AND t.department_id = b.department_id
        AND t.sector_code IS NOT DISTINCT FROM b.sector_code)
    UNION ALL
    SELECT 'fx_quotes', count(*) FROM fx_b b WHERE NOT EXISTS (
        SELECT 1 FROM fx_t t WHERE t.series = b.series AND t.source = b.source AND t.day = b.day)
)
SELECT table_name, CAST(rows_added AS BIGINT) AS rows_added, rows_added > 0 AS changed,
       bool_and(rows_added > 0) OVER () AS all_changed
FROM counts
