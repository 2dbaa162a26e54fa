-- Keys published by at least two releases, first and last value.
WITH per_release AS (
    SELECT period, area_id, subdivision_id, release_date, value,
           row_number() OVER (PARTITION BY period, area_id, subdivision_id, release_date
                              ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM cpi_values
), r AS (SELECT * FROM per_release WHERE rn = 1),
k AS (SELECT period, area_id, subdivision_id, min(release_date) AS first_release,
             max(release_date) AS last_release, count(*) AS releases
      FROM r GROUP BY ALL HAVING count(*) >= 2)
SELECT k.period, k.area_id, k.subdivision_id, k.first_release, f.value AS first_value,
       k.last_release, l.value AS last_value, k.releases,
       f.value IS DISTINCT FROM l.value AS changed
FROM k JOIN r f ON f.period = k.period AND f.area_id = k.area_id
        AND f.subdivision_id = k.subdivision_id AND f.release_date = k.first_release
       JOIN r l ON l.period = k.period AND l.area_id = k.area_id
        AND l.subdivision_id = k.subdivision_id AND l.release_date = k.last_release
