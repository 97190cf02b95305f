SELECT
    day AS reference_date, count(*) AS row_count, count(DISTINCT cod) AS code_count,
    sum(weight) AS total_part, max(weight) AS max_part
FROM (SELECT DISTINCT cod, asset, type, part, theoricalQty, day, weight FROM ${parsed_rows})
WHERE cod IS NOT NULL AND day IS NOT NULL AND weight BETWEEN 0 AND 100
GROUP BY day
