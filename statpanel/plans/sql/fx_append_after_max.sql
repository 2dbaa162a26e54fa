-- Days later than the stored maximum of each series and house.
WITH ranked_t AS (
    SELECT *, row_number() OVER (PARTITION BY series, source, day
        ORDER BY scraped_at DESC, sell DESC NULLS LAST, buy DESC NULLS LAST) AS rn
    FROM fx_quotes WHERE scraped_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
), t AS (SELECT series, source, day, buy, sell, scraped_at FROM ranked_t WHERE rn = 1), ranked_b AS (
    SELECT *, row_number() OVER (PARTITION BY series, source, day
        ORDER BY scraped_at DESC, sell DESC NULLS LAST, buy DESC NULLS LAST) AS rn
    FROM fx_quotes
), b AS (SELECT series, source, day, buy, sell, scraped_at FROM ranked_b WHERE rn = 1),
mx AS (SELECT series, source, max(day) AS d FROM t GROUP BY ALL)
SELECT b.series, b.source, b.day, b.buy, b.sell FROM b
LEFT JOIN mx ON mx.series = b.series AND mx.source = b.source
WHERE mx.d IS NULL OR b.day > mx.d
