WITH bands AS ${volatility_bands}, vertices AS (
    SELECT ticker, reference_date, 1 AS leg, position AS step, upper AS value FROM bands
    UNION ALL
    SELECT ticker, reference_date, 2, -position, lower FROM bands
)
SELECT
    ticker, row_number() OVER (PARTITION BY ticker ORDER BY leg, step) AS vertex,
    reference_date, value
FROM vertices
