WITH files AS (
    SELECT
        date, object_key, min(landed_at) AS landed_at,
        list_sort(list(DISTINCT cod)) AS securities,
        list_sort(list(DISTINCT (cod, weight))) AS weights
    FROM ${parsed_rows}
    WHERE cod IS NOT NULL AND date IS NOT NULL
    GROUP BY date, object_key
)
SELECT
    date AS reference_date, object_key,
    first(object_key) OVER portfolio AS original_key,
    weights IS DISTINCT FROM first(weights) OVER portfolio AS revised
FROM files
WINDOW portfolio AS (PARTITION BY date, securities ORDER BY landed_at, object_key)
QUALIFY object_key <> original_key
