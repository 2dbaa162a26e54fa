-- Daily mean sell per series and each rate's gap to the official rate.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series, source, day
        ORDER BY scraped_at DESC, sell DESC NULLS LAST, buy DESC NULLS LAST) AS rn
    FROM fx_quotes
), q AS (SELECT * FROM ranked WHERE rn = 1 AND series IN ('oficial', 'mayorista', 'blue', 'mep', 'ccl')),
w AS (
    SELECT day,
           avg(sell) FILTER (WHERE series = 'oficial') AS oficial,
           avg(sell) FILTER (WHERE series = 'mayorista') AS mayorista,
           avg(sell) FILTER (WHERE series = 'blue') AS blue,
           avg(sell) FILTER (WHERE series = 'mep') AS mep,
           avg(sell) FILTER (WHERE series = 'ccl') AS ccl
    FROM q GROUP BY day
)
SELECT day, oficial, mayorista, blue, mep, ccl,
       CASE WHEN oficial <> 0 THEN 100 * (mayorista / oficial - 1) END AS mayorista_gap_pct,
       CASE WHEN oficial <> 0 THEN 100 * (blue / oficial - 1) END AS blue_gap_pct,
       CASE WHEN oficial <> 0 THEN 100 * (mep / oficial - 1) END AS mep_gap_pct,
       CASE WHEN oficial <> 0 THEN 100 * (ccl / oficial - 1) END AS ccl_gap_pct
FROM w
