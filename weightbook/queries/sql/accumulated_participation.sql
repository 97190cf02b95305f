SELECT
    object_key, row_number() OVER ranked AS position, cod AS code, weight AS part,
    sum(weight) OVER ranked AS accumulated_part
FROM ${parsed_rows}
WHERE cod IS NOT NULL AND weight BETWEEN 0 AND 100
WINDOW ranked AS (PARTITION BY object_key ORDER BY weight DESC, cod ROWS UNBOUNDED PRECEDING)
