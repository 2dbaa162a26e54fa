-- Province codes of the dictionary's free-text province names.
WITH k AS (SELECT DISTINCT province_id,
       regexp_replace(regexp_replace(translate(lower(province_name), 'áéíóúüñ', 'aeiouun'),
                                     '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS key FROM geo),
l AS (SELECT DISTINCT province_name AS label,
       regexp_replace(regexp_replace(translate(lower(province_name), 'áéíóúüñ', 'aeiouun'),
                                     '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS key FROM departments)
SELECT l.label, CAST(k.province_id AS INTEGER) AS province_id FROM l LEFT JOIN k USING (key)
