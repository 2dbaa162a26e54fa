-- Every cell read as a Spanish-style number or null.
SELECT doc_id, sheet, row, col, CASE WHEN regexp_full_match(trim(text), '(\$\s*)?-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?') THEN CAST(replace(replace(regexp_replace(trim(text), '^\$\s*', ''), '.', ''), ',', '.') AS DOUBLE) END AS number FROM (SELECT DISTINCT * FROM sheet_cells) AS sheet_cells
