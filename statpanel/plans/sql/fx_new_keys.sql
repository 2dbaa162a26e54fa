-- Quotes scraped since 2024 for keys not stored before.
WITH ranked_t AS (
    SELECT *, row_number() OVER (PARTITION BY series, source, day
        ORDER BY scraped_at DESC, sell DESC NULLS LAST, buy DESC NULLS LAST) AS rn
    FROM fx_quotes WHERE scraped_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
), t AS (SELECT series, source, day, buy, sell, scraped_at FROM ranked_t WHERE rn = 1), ranked_b AS (
    SELECT *, row_number() OVER (PARTITION BY series, source, day
        ORDER BY scraped_at DESC, sell DESC NULLS LAST, buy DESC NULLS LAST) AS rn
    FROM fx_quotes WHERE scraped_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
), b AS (SELECT series, source, day, buy, sell, scraped_at FROM ranked_b WHERE rn = 1)
SELECT b.series, b.source, b.day, b.buy, b.sell FROM b
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.series = b.series AND t.source = b.source AND t.day = b.day)
