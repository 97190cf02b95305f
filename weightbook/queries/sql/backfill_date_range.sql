SELECT * FROM ${refined_after_merge}
WHERE reference_date BETWEEN '2024-01-08' AND '2024-01-19'
UNION ALL
SELECT * REPLACE (nullif(reference_date, '') AS reference_date) FROM ${refine_snapshots}
WHERE reference_date NOT BETWEEN '2024-01-08' AND '2024-01-19'
