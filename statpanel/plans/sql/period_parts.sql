-- Calendar parts of every month in the jobs data.
SELECT DISTINCT period, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
       CAST(date_trunc('month', period) + INTERVAL 1 MONTH AS DATE) AS next_month,
       CAST(date_trunc('month', period) - INTERVAL 12 MONTH AS DATE) AS year_earlier,
       make_date(year(period) - 1, 12, 1) AS previous_december
FROM dept_jobs
