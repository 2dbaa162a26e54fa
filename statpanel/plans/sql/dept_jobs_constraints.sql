-- Violations per rule and department in the raw extracts.
WITH dup AS (
    SELECT 'duplicate_line' AS rule, department_id, sum(n - 1) AS violations FROM (
        SELECT source_file, period, department_id, sector_code, jobs, mean_wage, count(*) AS n
        FROM dept_jobs GROUP BY ALL) g
    GROUP BY department_id
), other AS (
    SELECT 'unknown_department' AS rule, j.department_id, count(*) AS violations
    FROM dept_jobs j WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = j.department_id)
    GROUP BY j.department_id
    UNION ALL
    SELECT 'null_jobs', department_id, count(*) FROM dept_jobs WHERE jobs IS NULL GROUP BY department_id
    UNION ALL
    SELECT 'province_mismatch', j.department_id, count(*)
    FROM dept_jobs j JOIN departments d ON d.department_id = j.department_id
    WHERE j.province_id <> d.province_id GROUP BY j.department_id
)
SELECT rule, department_id, CAST(violations AS BIGINT) AS violations
FROM (SELECT * FROM dup UNION ALL SELECT * FROM other) WHERE violations > 0
