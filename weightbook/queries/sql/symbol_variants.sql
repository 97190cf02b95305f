SELECT
    cod AS code, count(*) AS row_count,
    first(cod) OVER spellings AS usual_code,
    first(count(*)) OVER spellings AS usual_row_count
FROM raw_snapshots
WHERE cod IS NOT NULL
GROUP BY cod
WINDOW spellings AS (PARTITION BY upper(trim(cod, ' ')) ORDER BY count(*) DESC, cod)
QUALIFY code <> usual_code
