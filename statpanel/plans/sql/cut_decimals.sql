-- Daily changes cut toward zero (1 and 3 places) and downward (1 place).
WITH ranked_a AS (
    SELECT *, row_number() OVER (PARTITION BY series, source, day
        ORDER BY scraped_at DESC, sell DESC NULLS LAST, buy DESC NULLS LAST) AS rn
    FROM fx_quotes
), q AS (SELECT series, source, day, buy, sell, scraped_at FROM ranked_a WHERE rn = 1), dc AS (
    SELECT c.series, c.source, c.day, c.sell, p.day AS previous_day, p.sell AS previous_sell,
           CASE WHEN p.sell <> 0 THEN 100 * (c.sell / p.sell - 1) END AS change_pct
    FROM q c LEFT JOIN q p ON p.series = c.series AND p.source = c.source
        AND p.day = (SELECT max(x.day) FROM q x WHERE x.series = c.series AND x.source = c.source
                     AND x.day < c.day)
)
SELECT series, source, day, change_pct, CAST(trunc(CAST(round(change_pct, 9) AS DECIMAL(38, 9)) * 10) / 10 AS DOUBLE) AS trunc1,
       CAST(trunc(CAST(round(change_pct, 9) AS DECIMAL(38, 9)) * 1000) / 1000 AS DOUBLE) AS trunc3, CAST(floor(CAST(round(change_pct, 9) AS DECIMAL(38, 9)) * 10) / 10 AS DOUBLE) AS floor1
FROM dc WHERE change_pct IS NOT NULL
