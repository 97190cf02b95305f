SELECT
    ticker, row_number() OVER (ORDER BY min(reference_date), ticker) AS position,
    min(reference_date) AS first_date
FROM ${volatility_bands}
GROUP BY ticker
