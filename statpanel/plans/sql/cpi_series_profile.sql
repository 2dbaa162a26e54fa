-- Raw series profile: rows, distinct months, gaps and nulls.
SELECT area_id, subdivision_id, count(*) AS row_count, count(DISTINCT period) AS distinct_periods,
       min(period) AS first_period, max(period) AS last_period,
       CAST(date_diff('month', min(period), max(period)) + 1 - count(DISTINCT period) AS BIGINT)
           AS missing_months,
       CAST(count(*) - count(value) AS BIGINT) AS null_rows
FROM cpi_values GROUP BY area_id, subdivision_id
