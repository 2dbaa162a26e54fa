-- Trend marker and signed percent with a decimal comma.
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
), r AS (SELECT *, round(change_pct, 2) AS r2 FROM dc)
SELECT series, source, day, change_pct,
       CASE WHEN change_pct IS NULL THEN NULL ELSE
           (CASE WHEN change_pct > 0 THEN '▲' WHEN change_pct < 0 THEN '▼' ELSE '=' END) || ' ' ||
           (CASE WHEN r2 > 0 THEN '+' WHEN r2 < 0 THEN '-' ELSE '' END) ||
           replace(printf('%.2f', abs(r2)), '.', ',') || '%' END AS label
FROM r
