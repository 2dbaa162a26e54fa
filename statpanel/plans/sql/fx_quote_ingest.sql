-- Current quote per series, house and day: latest scrape wins.
WITH ranked_a AS (
    SELECT *, row_number() OVER (PARTITION BY series, source, day
        ORDER BY scraped_at DESC, sell DESC NULLS LAST, buy DESC NULLS LAST) AS rn
    FROM fx_quotes
), q AS (SELECT series, source, day, buy, sell, scraped_at FROM ranked_a WHERE rn = 1)
SELECT series, source, day, buy, sell, scraped_at FROM q
