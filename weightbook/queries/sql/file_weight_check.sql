SELECT
    object_key, count(*) AS row_count,
    count(*) - count(*) FILTER (isfinite(weight)) AS missing_parts,
    round(sum(weight) FILTER (isfinite(weight)), 6) AS total_part,
    missing_parts = 0 AND total_part BETWEEN 99.9 AND 100.1 AS balanced
FROM ${parsed_rows}
GROUP BY object_key
