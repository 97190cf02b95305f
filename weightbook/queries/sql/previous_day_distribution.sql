SELECT weight AS part, asset AS ticker, cod AS code
FROM ${parsed_rows}
WHERE date = '2024-01-30' AND cod IS NOT NULL AND asset IS NOT NULL AND weight IS NOT NULL
