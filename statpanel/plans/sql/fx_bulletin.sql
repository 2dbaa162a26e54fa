-- Thirty-day exchange-rate bulletin per series and house.
WITH ranked_a AS (
    SELECT *, row_number() OVER (PARTITION BY series, source, day
        ORDER BY scraped_at DESC, sell DESC NULLS LAST, buy DESC NULLS LAST) AS rn
    FROM fx_quotes
), q AS (SELECT series, source, day, buy, sell, scraped_at FROM ranked_a WHERE rn = 1), win AS (
    SELECT * FROM q WHERE sell IS NOT NULL
      AND day BETWEEN DATE '2024-06-28' - INTERVAL 30 DAY AND DATE '2024-06-28'
), r AS (SELECT *, row_number() OVER (PARTITION BY series, source ORDER BY day DESC) AS rn,
                count(*) OVER (PARTITION BY series, source) AS obs FROM win),
bul AS (
    SELECT a.series, a.source, a.day AS last_day, a.sell, b.sell AS previous_sell,
           CASE WHEN b.sell <> 0 THEN 100 * (a.sell / b.sell - 1) END AS change_pct, a.obs
    FROM r a LEFT JOIN r b ON b.series = a.series AND b.source = a.source AND b.rn = 2
    WHERE a.rn = 1
)
SELECT series, source, last_day, sell, previous_sell, change_pct,
       CASE WHEN change_pct > 0 THEN 'up' WHEN change_pct < 0 THEN 'down'
            WHEN change_pct = 0 THEN 'flat' END AS trend,
       CAST(obs AS BIGINT) AS observations
FROM bul
