-- Official quotes with the nearest month's national general level.
WITH ranked_a AS (
    SELECT *, row_number() OVER (PARTITION BY series, source, day
        ORDER BY scraped_at DESC, sell DESC NULLS LAST, buy DESC NULLS LAST) AS rn
    FROM fx_quotes
), q AS (SELECT series, source, day, buy, sell, scraped_at FROM ranked_a WHERE rn = 1), ranked_c AS (
    SELECT v.*, row_number() OVER (
        PARTITION BY period, area_id, subdivision_id
        ORDER BY release_date DESC, loaded_at DESC, value DESC NULLS LAST, region_id DESC) AS rn
    FROM cpi_values v
), cpi AS (SELECT period, value FROM ranked_c WHERE rn = 1 AND area_id = 1 AND subdivision_id = 1
             AND value IS NOT NULL),
l AS (SELECT source, day, sell FROM q WHERE series = 'oficial'),
cand AS (
    SELECT l.source, l.day, l.sell, c.period AS cpi_period, c.value AS cpi,
           row_number() OVER (PARTITION BY l.source, l.day
                              ORDER BY abs(date_diff('day', c.period, l.day)), c.period) AS rn
    FROM l LEFT JOIN cpi c ON TRUE
)
SELECT source, day, sell, cpi_period, CAST(date_diff('day', cpi_period, day) AS INTEGER) AS distance_days,
       cpi, CASE WHEN cpi <> 0 THEN sell / (cpi / 100) END AS real_sell
FROM cand WHERE rn = 1
