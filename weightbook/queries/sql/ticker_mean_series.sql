SELECT
    ticker, row_number() OVER (PARTITION BY ticker ORDER BY position) AS point,
    code, reference_date, mean_part_7_days
FROM ${volatility_bands}
