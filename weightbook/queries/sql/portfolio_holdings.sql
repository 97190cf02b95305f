WITH last_uploads AS (
    SELECT * FROM ${parsed_rows} JOIN portfolio_files USING (object_key)
    WHERE day IS NOT NULL AND portfolio_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY portfolio_id, day ORDER BY landed_at DESC, object_key DESC) = 1
)
SELECT portfolio_id, day AS reference_date, cod AS code, max(weight) AS part, object_key
FROM last_uploads
WHERE cod IS NOT NULL AND weight BETWEEN 0 AND 100
GROUP BY portfolio_id, day, cod, object_key
