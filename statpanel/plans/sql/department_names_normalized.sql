-- Names as comparison keys.
SELECT department_id,
       regexp_replace(regexp_replace(translate(lower(department_name), 'áéíóúüñ', 'aeiouun'),
                                     '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS name_key,
       regexp_replace(regexp_replace(translate(lower(province_name), 'áéíóúüñ', 'aeiouun'),
                                     '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS province_key
FROM departments
