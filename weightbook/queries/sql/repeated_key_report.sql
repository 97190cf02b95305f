SELECT
    cod AS code, date AS reference_date, count(*) AS row_count,
    count(DISTINCT object_key) AS file_count, count(DISTINCT finite) AS distinct_parts,
    min(finite) AS min_part, max(finite) AS max_part, distinct_parts > 1 AS conflicting
FROM (SELECT *, CASE WHEN isfinite(weight) THEN weight END AS finite FROM ${parsed_rows})
WHERE cod IS NOT NULL AND date IS NOT NULL
GROUP BY cod, date
HAVING count(*) > 1
