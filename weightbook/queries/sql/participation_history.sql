SELECT
    row_number() OVER (ORDER BY day, asset, cod, weight) AS position,
    cod AS code, day AS reference_date, weight AS part, asset AS ticker
FROM ${parsed_rows}
WHERE cod IN (SELECT code FROM watchlist)
    AND asset IS NOT NULL AND weight IS NOT NULL AND day IS NOT NULL
